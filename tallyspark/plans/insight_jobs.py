"""Insight jobs: money flow, learned categories, schedule upkeep, recurring
payments, replica comparison and dashboard metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import insights as N
from tallyspark.operators import maintenance as M
from tallyspark.operators import recurring as R
from tallyspark.operators.ledger import transfer_payees
from tallyspark.plans.common import AS_OF, live, load, resolved
from tallyspark.plans.report_jobs import YEAR_END, YEAR_START, _spend_rows
from tallyspark.plans.schedule_jobs import _occurrences, _status


def money_flow(spark: SparkSession, base: str) -> DataFrame:
    """Income to group to category flow of 2024 spending, small leaves folded."""
    spend = _spend_rows(spark, base).where(F.col("date").between(F.lit(YEAR_START), F.lit(YEAR_END)))
    return N.money_flow(spend.select("budget_id", "category", "amount"), load(spark, base, "categories"))


def learn_payee_categories(spark: SparkSession, base: str) -> DataFrame:
    """Proposed payee-to-category rules from rows whose category was edited
    (the category edits come from the change log)."""
    tx = resolved(spark, base)
    edits = (
        load(spark, base, "change_messages")
        .where((F.col("dataset") == "transactions") & (F.col("column_name") == "category"))
        .select("budget_id", F.col("row_id").alias("id"))
        .distinct()
        .join(tx.select("budget_id", "id", "date"), ["budget_id", "id"])
    )
    return N.learn_payee_categories(tx, edits, load(spark, base, "payees"), load(spark, base, "accounts"), AS_OF)


def advance_schedules(spark: SparkSession, base: str) -> DataFrame:
    """Rows to post for due or missed auto-posting schedules and the next
    dates or completion of paid ones."""
    return N.advance_schedules(load(spark, base, "schedules"), _status(spark, base), _occurrences(spark, base), AS_OF)


# Schedules are proposed for what still recurs; nine months hold enough dates of every pattern.
RECURRING_SINCE = AS_OF - dt.timedelta(days=270)


def discover_recurring(spark: SparkSession, base: str) -> DataFrame:
    """Payees whose recent unscheduled, non-transfer rows recur on a pattern."""
    return R.discover_recurring(_recurring_rows(spark, base).where(F.col("date") >= F.lit(RECURRING_SINCE)))


# The replica that stopped syncing saw the log up to this moment.
REPLICA_SYNCED_UNTIL = dt.datetime(2024, 7, 1)


def replica_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Where a replica that stopped syncing mid-2024 diverges from the full log.

    Both replicas are built from the change log: one holds the messages it
    had received by the cut-off, the other holds every message.
    """
    log = load(spark, base, "change_messages")
    return N.replica_divergence(log.where(F.col("received_at") < F.lit(REPLICA_SYNCED_UNTIL)), log)


# Saved dashboard metrics: name, kind and the rows or budget cells they cover.
DASHBOARD_METRICS = [
    {"name": "spent_2024", "kind": "sum", "where": "NOT is_parent AND amount < 0 AND year(date) = 2024"},
    {"name": "income_2024", "kind": "sum", "where": "NOT is_parent AND amount > 0 AND year(date) = 2024"},
    {"name": "uncategorized_rows", "kind": "count", "where": "category IS NULL AND NOT is_parent"},
    {"name": "uncleared_rows", "kind": "count", "where": "NOT cleared"},
    {"name": "budgeted_2024", "kind": "budgeted", "where": "year(month) = 2024"},
]


def named_dashboard_metrics(spark: SparkSession, base: str) -> DataFrame:
    return N.named_metrics(resolved(spark, base), load(spark, base, "budget_months"), DASHBOARD_METRICS)


def _recurring_rows(spark: SparkSession, base: str) -> DataFrame:
    payees = load(spark, base, "payees")
    return (
        resolved(spark, base)
        .where(~F.col("is_parent") & F.col("payee").isNotNull() & F.col("schedule").isNull())
        .join(transfer_payees(payees).select("budget_id", "payee"), ["budget_id", "payee"], "left_anti")
        .select("budget_id", "payee", "id", "date", "amount")
    )


def backdate_recurring(spark: SparkSession, base: str) -> DataFrame:
    """Earliest start of each discovered recurring pattern backed by rows."""
    return R.backdate_recurring(discover_recurring(spark, base), _recurring_rows(spark, base))


def merge_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Merges of manual rows with their imported duplicates (same account and
    amount within three days), found in the ledger itself."""
    ledger = load(spark, base, "ledger_transactions")
    return M.merge_duplicates(ledger, M.duplicate_pairs(live(spark, base)))


def close_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Changes that finish closing the accounts flagged closed: delete the
    empty ones and move remaining balances to an open account."""
    accounts = load(spark, base, "accounts")
    requests = accounts.where(F.coalesce("closed", F.lit(False)) & ~F.coalesce("tombstone", F.lit(False))).select(
        "budget_id", F.col("id").alias("account"), F.lit(False).alias("force")
    )
    return M.close_accounts(accounts, live(spark, base), requests, AS_OF)


def reconcile_account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Statement reconciliation of every account that imports statements.

    Each imported statement file gives the account a statement dated at its
    last line; its closing balance is the account's ledger balance on that
    day (cleared or not, as a bank would report it), so the difference is
    whatever the ledger has not yet cleared.
    """
    from tallyspark.operators.statements import clean_statement_lines

    lines = clean_statement_lines(load(spark, base, "statement_lines")).where(F.col("reject_reason").isNull())
    statements = lines.groupBy("budget_id", "account", "file").agg(F.max("date").alias("statement_date"))
    ledger = live(spark, base).where(~F.col("is_parent"))
    daily = ledger.groupBy("budget_id", "account", "date").agg(F.sum("amount").alias("_d"))
    w = Window.partitionBy("budget_id", "account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("budget_id", "account", "date", F.sum("_d").over(w).alias("_cum"))
    balances = statements.join(running, ["budget_id", "account"], "left").where(
        F.col("date").isNull() | (F.col("date") <= F.col("statement_date"))
    ).groupBy("budget_id", "account", "statement_date").agg(
        F.coalesce(F.max_by("_cum", "date"), F.lit(0)).cast("bigint").alias("closing_balance")
    )
    return M.reconcile_statements(ledger, balances)
