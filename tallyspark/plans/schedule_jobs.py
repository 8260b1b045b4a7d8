"""Schedule and rule jobs: recurrences, next dates, status, forecasts, rule order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import rules as RU
from tallyspark.operators import schedules as SC
from pyspark.sql import functions as F

from tallyspark.operators.registers import account_balances
from tallyspark.plans.common import AS_OF, LIVE_LEDGER_CTE, live, load, resolved
from tallyspark.plans.ledger_jobs import ACCOUNT_BALANCES_SQL

WINDOW_START = dt.date(2021, 1, 1)
WINDOW_END = dt.date(2025, 12, 31)
FORECAST_END = dt.date(2025, 3, 31)


def _occurrences(spark: SparkSession, base: str) -> DataFrame:
    return SC.expand_recurrences(load(spark, base, "schedules"), WINDOW_START, WINDOW_END)


def expand_recurrences(spark: SparkSession, base: str) -> DataFrame:
    return _occurrences(spark, base)


# Reference SQL: recurrences expanded with a recursive query, one period at a time.
EXPAND_CTE = r"""
active AS (
  SELECT * FROM schedules WHERE NOT coalesce(tombstone, false) AND NOT coalesce(completed, false)
),
rec AS (
  SELECT budget_id, id AS schedule_id, recurrence.frequency AS freq, greatest(coalesce(recurrence.interval, 1), 1) AS step,
    recurrence.start AS start, recurrence.patterns AS patterns, recurrence.skip_weekend AS skip_weekend,
    coalesce(recurrence.weekend_solve_mode, 'after') AS mode, recurrence.end_mode AS end_mode,
    recurrence.end_occurrences AS end_n, recurrence.end_date AS end_date
  FROM active WHERE recurrence IS NOT NULL
),
periods(budget_id, schedule_id, k) AS (
  SELECT budget_id, schedule_id, 0 FROM rec
  UNION ALL
  SELECT p.budget_id, p.schedule_id, p.k + 1 FROM periods p JOIN rec r USING (budget_id, schedule_id)
  WHERE CASE r.freq WHEN 'daily' THEN r.start + (p.k + 1) * r.step
                    WHEN 'weekly' THEN r.start + (p.k + 1) * 7 * r.step
                    WHEN 'monthly' THEN date_trunc('month', r.start) + to_months((p.k + 1) * r.step)
                    ELSE date_trunc('year', r.start) + to_years((p.k + 1) * r.step) END <= DATE '2026-01-03'
),
cand AS (
  SELECT r.*, p.k, (date_trunc('month', r.start) + to_months(p.k * r.step))::DATE AS m
  FROM rec r JOIN periods p USING (budget_id, schedule_id)
),
raw AS (
  SELECT budget_id, schedule_id, start, skip_weekend, mode, end_mode, end_n, end_date, CASE freq
      WHEN 'daily' THEN start + k * step
      WHEN 'weekly' THEN start + k * 7 * step
      WHEN 'monthly' THEN TRY_CAST(printf('%04d-%02d-%02d', year(m), month(m), day(start)) AS DATE)
      ELSE TRY_CAST(printf('%04d-%02d-%02d', year(start) + k * step, month(start), day(start)) AS DATE) END AS date
  FROM cand WHERE NOT (freq = 'monthly' AND coalesce(len(patterns), 0) > 0)
  UNION ALL
  SELECT budget_id, schedule_id, start, skip_weekend, mode, end_mode, end_n, end_date,
    CASE WHEN pt.type = 'day' AND pt.value = -1 THEN last_day(m)
         WHEN pt.type = 'day' AND pt.value > 0 THEN TRY_CAST(printf('%04d-%02d-%02d', year(m), month(m), pt.value) AS DATE)
         WHEN pt.type <> 'day' AND pt.value <> 0 THEN list_filter(
           generate_series(m::TIMESTAMP, last_day(m)::TIMESTAMP, INTERVAL 1 DAY)::DATE[],
           lambda d: dayofweek(d) = list_position(['SU', 'MO', 'TU', 'WE', 'TH', 'FR', 'SA'], pt.type) - 1)[pt.value]
    END
  FROM (SELECT *, unnest(patterns) AS pt FROM cand WHERE freq = 'monthly' AND coalesce(len(patterns), 0) > 0)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY budget_id, schedule_id ORDER BY date) AS n
  FROM (SELECT DISTINCT * FROM raw WHERE date IS NOT NULL AND date >= start AND date <= DATE '2026-01-03')
),
ended AS (
  SELECT * FROM numbered
  WHERE NOT (end_mode = 'after_n_occurrences' AND n > coalesce(end_n, 0))
    AND NOT (end_mode = 'on_date' AND date > end_date)
),
occurrences AS (
  SELECT DISTINCT budget_id, schedule_id, date FROM (
    SELECT budget_id, schedule_id, CASE
        WHEN NOT coalesce(skip_weekend, false) THEN date
        WHEN dayofweek(date) = 6 THEN CASE WHEN mode = 'before' THEN date - 1 ELSE date + 2 END
        WHEN dayofweek(date) = 0 THEN CASE WHEN mode = 'before' THEN date - 2 ELSE date + 1 END
        ELSE date END AS date
    FROM ended
    UNION ALL
    SELECT budget_id, id, date FROM active WHERE recurrence IS NULL
  ) WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
)
"""

EXPAND_RECURRENCES_SQL = "WITH RECURSIVE " + EXPAND_CTE + "SELECT * FROM occurrences"


def schedule_next_dates(spark: SparkSession, base: str) -> DataFrame:
    return SC.next_dates(_occurrences(spark, base), AS_OF)


SCHEDULE_NEXT_DATES_SQL = "WITH RECURSIVE " + EXPAND_CTE + r"""
SELECT budget_id, schedule_id, coalesce(min(date) FILTER (WHERE date >= DATE '2025-01-01'), max(date)) AS next_date,
  min(date) FILTER (WHERE date >= DATE '2025-01-01') IS NULL AS exhausted
FROM occurrences GROUP BY ALL
"""


def _status(spark: SparkSession, base: str) -> DataFrame:
    return SC.schedule_status(load(spark, base, "schedules"), live(spark, base), AS_OF)


def schedule_status(spark: SparkSession, base: str) -> DataFrame:
    return _status(spark, base)


STATUS_CTE = LIVE_LEDGER_CTE + r""",
status AS (
  SELECT s.budget_id, s.id AS schedule_id, s.next_date,
    CASE WHEN coalesce(s.completed, false) THEN 'completed'
         WHEN EXISTS (SELECT 1 FROM live_ledger l WHERE l.budget_id = s.budget_id AND l.schedule = s.id
                      AND l.date >= s.next_date - 2)
           THEN 'paid'
         WHEN s.next_date = DATE '2025-01-01' THEN 'due'
         WHEN s.next_date - DATE '2025-01-01' BETWEEN 1 AND 7 THEN 'upcoming'
         WHEN s.next_date < DATE '2025-01-01' THEN 'missed'
         ELSE 'scheduled' END AS status
  FROM schedules s WHERE NOT coalesce(s.tombstone, false)
)
"""

SCHEDULE_STATUS_SQL = "WITH " + STATUS_CTE + "SELECT * FROM status"


def forecast_transactions(spark: SparkSession, base: str) -> DataFrame:
    return SC.forecast(load(spark, base, "schedules"), _occurrences(spark, base), _status(spark, base), AS_OF, FORECAST_END)


FORECAST_TRANSACTIONS_SQL = "WITH RECURSIVE " + EXPAND_CTE + "," + STATUS_CTE + r""",
f AS (
  SELECT o.budget_id, o.schedule_id, o.date, s.payee, s.account,
    CASE WHEN s.amount_op = 'isbetween' THEN floor((s.amount + s.amount_max) / 2 + 0.5) ELSE s.amount END::BIGINT AS amount,
    row_number() OVER (PARTITION BY o.budget_id, o.schedule_id ORDER BY o.date) AS n, st.status
  FROM occurrences o JOIN active s ON s.budget_id = o.budget_id AND s.id = o.schedule_id
  JOIN status st ON st.budget_id = o.budget_id AND st.schedule_id = o.schedule_id
  WHERE o.date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND (s.next_date IS NULL OR o.date >= s.next_date)
)
SELECT budget_id, schedule_id, date, payee, account, amount FROM f WHERE NOT (status = 'paid' AND n = 1)
"""


def projected_balances(spark: SparkSession, base: str) -> DataFrame:
    """Every account's balance through the first quarter of 2025 from its scheduled transactions."""
    return SC.projected_balances(
        forecast_transactions(spark, base), load(spark, base, "payees"),
        account_balances(live(spark, base), load(spark, base, "accounts")),
    )


PROJECTED_BALANCES_SQL = FORECAST_TRANSACTIONS_SQL.replace(
    "SELECT budget_id, schedule_id, date, payee, account, amount FROM f WHERE NOT (status = 'paid' AND n = 1)", """,
rows AS (SELECT * FROM f WHERE NOT (status = 'paid' AND n = 1)),
changes AS (
  SELECT budget_id, account, date, coalesce(amount, 0) AS v FROM rows
  UNION ALL
  SELECT r.budget_id, p.transfer_acct, r.date, -coalesce(r.amount, 0)
  FROM rows r JOIN payees p ON p.budget_id = r.budget_id AND p.id = r.payee WHERE p.transfer_acct IS NOT NULL
),
days AS (SELECT budget_id, account, date, sum(v)::BIGINT AS change FROM changes GROUP BY ALL),
balances AS (""" + ACCOUNT_BALANCES_SQL + """)
SELECT d.budget_id, d.account, d.date, d.change, (b.balance + (
  SELECT sum(e.change) FROM days e WHERE e.budget_id = d.budget_id AND e.account = d.account AND e.date <= d.date
))::BIGINT AS balance
FROM days d JOIN balances b ON b.budget_id = d.budget_id AND b.account = d.account
""")


def rank_rules(spark: SparkSession, base: str) -> DataFrame:
    return RU.rank_rules(load(spark, base, "rules"))


RANK_RULES_SQL = r"""
WITH r AS (
  SELECT budget_id, id AS rule_id,
    CASE WHEN stage IS NULL THEN 1 WHEN stage = 'pre' THEN 0 WHEN stage = 'post' THEN 2 END AS stage_order,
    coalesce(conditions, []) AS conds
  FROM rules WHERE NOT coalesce(tombstone, false)
),
s AS (
  SELECT budget_id, rule_id, stage_order,
    coalesce(list_sum([CASE WHEN c.op IN ('is', 'isNot') THEN 10 WHEN c.op IN ('oneOf', 'notOneOf') THEN 9
                            WHEN c.op IN ('isapprox', 'isbetween') THEN 5 WHEN c.op IN ('gt', 'gte', 'lt', 'lte') THEN 1
                            ELSE 0 END FOR c IN conds]), 0) AS base,
    len(conds) > 0 AND list_bool_and([c.op IN ('is', 'isNot', 'isapprox', 'oneOf', 'notOneOf') FOR c IN conds]) AS exact
  FROM r WHERE stage_order IS NOT NULL
)
SELECT budget_id, rule_id, stage_order::INT AS stage_order, (CASE WHEN exact THEN base * 2 ELSE base END)::INT AS score,
  row_number() OVER (PARTITION BY budget_id ORDER BY stage_order, CASE WHEN exact THEN base * 2 ELSE base END, rule_id)::INT
    AS position
FROM s
"""


def _rule_programs(spark: SparkSession, base: str) -> DataFrame:
    return RU.rule_programs(*[load(spark, base, t) for t in ("rules", "schedules", "accounts")])


def apply_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the resolved ledger that the budget's rules change, with the
    new values and the rules that fired."""
    tx = resolved(spark, base).where(~F.col("is_parent")).select(
        "budget_id", "id", "account", "payee", "category", "imported_payee", "notes", "amount", "date", "schedule", "cleared"
    )
    return RU.apply_rules(tx, _rule_programs(spark, base))


def split_by_rule(spark: SparkSession, base: str) -> DataFrame:
    """Split legs of top-level rows that a splitting rule matches."""
    tx = resolved(spark, base).where(~F.col("is_parent") & ~F.col("is_child")).select(
        "budget_id", "id", "account", "payee", "category", "imported_payee", "notes", "amount", "date", "schedule"
    )
    return RU.split_by_rule(tx, _rule_programs(spark, base))
