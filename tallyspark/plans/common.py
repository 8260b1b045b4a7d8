"""Shared building blocks of the jobs: loading and resolving the ledger.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a lazy DataFrame.  The SQL pieces at the end
describe the same live and resolved ledgers in DuckDB's dialect; each job's
reference SQL starts from them, and the tests run that SQL over the same
tables to check the Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.ledger import live_ledger, resolve_ledger
from tallyspark.session import read_table

# Every job reads "today" from here instead of the wall clock.
AS_OF = dt.date(2025, 1, 1)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def live(spark: SparkSession, base: str) -> DataFrame:
    return live_ledger(load(spark, base, "ledger_transactions"))


def resolved(spark: SparkSession, base: str) -> DataFrame:
    return resolve_ledger(live(spark, base), load(spark, base, "payees"), load(spark, base, "categories"))


# Reference SQL: the live ledger as common table expressions.
LIVE_LEDGER_CTE = """
kept AS (
  SELECT * FROM ledger_transactions
  WHERE NOT coalesce(tombstone, false) AND date IS NOT NULL AND account IS NOT NULL
    AND date >= DATE '1995-01-01'
),
live_ledger AS (
  SELECT k.budget_id, k.id, coalesce(k.is_parent, false) AS is_parent,
    coalesce(k.is_child, false) AS is_child, k.parent_id, k.account,
    CASE WHEN coalesce(k.is_parent, false) THEN NULL ELSE k.category END AS category,
    coalesce(k.amount, 0)::BIGINT AS amount, k.payee, k.notes, k.date, k.imported_id,
    k.imported_payee, coalesce(k.starting_balance_flag, false) AS starting_balance_flag,
    k.transfer_id, k.sort_order, coalesce(k.cleared, false) AS cleared,
    coalesce(k.reconciled, false) AS reconciled, k.schedule
  FROM kept k
  WHERE NOT coalesce(k.is_child, false)
     OR EXISTS (SELECT 1 FROM kept p WHERE p.budget_id = k.budget_id AND p.id = k.parent_id)
)
"""

# Reference SQL: live ledger with payee and category redirects applied.
RESOLVED_LEDGER_CTE = LIVE_LEDGER_CTE + """,
payee_map AS (
  SELECT s.budget_id, s.id, t.id AS resolved
  FROM payees s LEFT JOIN payees t
    ON t.budget_id = s.budget_id AND t.id = s.target_id AND NOT coalesce(t.tombstone, false)
),
category_map AS (
  SELECT s.budget_id, s.id, t.id AS resolved
  FROM categories s LEFT JOIN categories t
    ON t.budget_id = s.budget_id AND t.id = s.target_id AND NOT coalesce(t.tombstone, false)
),
resolved_ledger AS (
  SELECT l.* REPLACE (pm.resolved AS payee, cm.resolved AS category)
  FROM live_ledger l
  LEFT JOIN payee_map pm ON pm.budget_id = l.budget_id AND pm.id = l.payee
  LEFT JOIN category_map cm ON cm.budget_id = l.budget_id AND cm.id = l.category
)
"""

# Reference SQL: on-budget accounts, transfer payees and live expense categories.
DIMENSIONS_CTE = """,
onbudget AS (
  SELECT DISTINCT budget_id, id AS account FROM accounts WHERE NOT coalesce(offbudget, false)
),
transfer_payees AS (
  SELECT budget_id, id AS payee, transfer_acct FROM payees WHERE transfer_acct IS NOT NULL
),
expense_categories AS (
  SELECT budget_id, id AS category FROM categories
  WHERE NOT coalesce(tombstone, false) AND NOT coalesce(is_income, false)
    AND NOT coalesce(group_is_income, false)
)
"""
