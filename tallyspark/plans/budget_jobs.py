"""Budget jobs: category-month activity, envelope and tracking budgets, goals.

All budget figures live on the dense ``(budget, category, month)`` grid of
``category_month_activity``.  The ledger is aggregated to that grain before
it meets any other table, so every later step works on one row per
category and month however large the ledger is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import budget as B
from tallyspark.operators import goals as G
from tallyspark.plans.common import AS_OF, DIMENSIONS_CTE, RESOLVED_LEDGER_CTE, load, resolved
from tallyspark.plans.schedule_jobs import _occurrences
from tallyspark.session import write_table


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return B.category_month_activity(
        resolved(spark, base), load(spark, base, "categories"), load(spark, base, "accounts"), AS_OF
    )


def _envelope(spark: SparkSession, base: str, activity: DataFrame | None = None) -> DataFrame:
    activity = activity if activity is not None else _activity(spark, base)
    return B.envelope_balances(activity, load(spark, base, "categories"), load(spark, base, "budget_months"))


def category_month_activity(spark: SparkSession, base: str) -> DataFrame:
    return _activity(spark, base)


# Reference SQL: the zero-filled category-month activity grid.
ACTIVITY_CTE = DIMENSIONS_CTE + """,
budget_rows AS (
  SELECT r.* FROM resolved_ledger r
  WHERE NOT r.is_parent AND r.category IS NOT NULL
    AND EXISTS (SELECT 1 FROM onbudget o WHERE o.budget_id = r.budget_id AND o.account = r.account)
),
spine AS (
  SELECT budget_id, unnest(generate_series(date_trunc('month', min(date))::DATE - INTERVAL 3 MONTH,
                                           TIMESTAMP '2026-01-01', INTERVAL 1 MONTH))::DATE AS month
  FROM budget_rows GROUP BY budget_id
),
act AS (
  SELECT budget_id, category, date_trunc('month', date)::DATE AS month, sum(amount) AS s, count(*) AS n
  FROM budget_rows GROUP BY ALL
),
activity AS (
  SELECT c.budget_id, c.id AS category, s.month, coalesce(a.s, 0)::BIGINT AS activity,
    coalesce(a.n, 0)::BIGINT AS n_rows
  FROM categories c JOIN spine s ON s.budget_id = c.budget_id
  LEFT JOIN act a ON a.budget_id = c.budget_id AND a.category = c.id AND a.month = s.month
  WHERE NOT coalesce(c.tombstone, false)
)
"""

CATEGORY_MONTH_ACTIVITY_SQL = "WITH " + RESOLVED_LEDGER_CTE + ACTIVITY_CTE + "SELECT * FROM activity"

# Reference SQL: the envelope recurrence month by month, as a recursive query.
ENVELOPE_CTE = ACTIVITY_CTE + """,
cells AS (
  SELECT a.budget_id, a.category, a.month, a.activity,
    coalesce(b.amount, 0)::BIGINT AS budgeted, coalesce(b.carry, false) AS carry_flag,
    row_number() OVER (PARTITION BY a.budget_id, a.category ORDER BY a.month) AS k
  FROM activity a
  JOIN expense_categories e ON e.budget_id = a.budget_id AND e.category = a.category
  LEFT JOIN (SELECT budget_id, month, category, sum(amount) AS amount, bool_or(coalesce(carryover, false)) AS carry
             FROM budget_months GROUP BY ALL) b
    ON b.budget_id = a.budget_id AND b.category = a.category AND b.month = a.month
),
envelope(budget_id, category, month, k, budgeted, activity, leftover, carry_flag) AS (
  SELECT budget_id, category, month, k, budgeted, activity, budgeted + activity, carry_flag
  FROM cells WHERE k = 1
  UNION ALL
  SELECT c.budget_id, c.category, c.month, c.k, c.budgeted, c.activity,
    c.budgeted + c.activity + CASE WHEN e.leftover > 0 OR e.carry_flag THEN e.leftover ELSE 0 END,
    c.carry_flag
  FROM envelope e JOIN cells c ON c.budget_id = e.budget_id AND c.category = e.category AND c.k = e.k + 1
)
"""


def envelope_budget_month(spark: SparkSession, base: str) -> DataFrame:
    """Envelope budget per expense category and month, written partitioned by month."""
    env = _envelope(spark, base).select("budget_id", "category", "month", "budgeted", "activity", "leftover")
    return write_table(env, "envelope_budget_month", partition_by=["month"]).select(
        "budget_id", "category", "month", "budgeted", "activity", "leftover"
    )


ENVELOPE_BUDGET_MONTH_SQL = "WITH RECURSIVE " + RESOLVED_LEDGER_CTE + ENVELOPE_CTE + """
SELECT budget_id, category, month, budgeted, activity, leftover::BIGINT AS leftover FROM envelope
"""


def envelope_month_summary(spark: SparkSession, base: str) -> DataFrame:
    activity = _activity(spark, base)
    env = _envelope(spark, base, activity)
    return B.envelope_summary(activity, env, load(spark, base, "categories")).select(
        "budget_id", "month", "income", "budgeted", "overspent_prev", "to_budget"
    )


ENVELOPE_MONTH_SUMMARY_SQL = "WITH RECURSIVE " + RESOLVED_LEDGER_CTE + ENVELOPE_CTE + """,
income AS (
  SELECT a.budget_id, a.month, sum(a.activity) AS income FROM activity a
  JOIN categories c ON c.budget_id = a.budget_id AND c.id = a.category
  WHERE coalesce(c.is_income, false) OR coalesce(c.group_is_income, false) GROUP BY ALL
),
prev AS (
  SELECT budget_id, category, month, budgeted,
    lag(CASE WHEN leftover < 0 AND NOT carry_flag THEN leftover ELSE 0 END, 1, 0)
      OVER (PARTITION BY budget_id, category ORDER BY month) AS over_prev
  FROM envelope
),
exp AS (SELECT budget_id, month, sum(budgeted) AS budgeted, sum(over_prev) AS over_prev FROM prev GROUP BY ALL),
months AS (SELECT DISTINCT budget_id, month FROM activity),
per AS (
  SELECT m.budget_id, m.month, coalesce(i.income, 0) AS income, coalesce(e.budgeted, 0) AS budgeted,
    coalesce(e.over_prev, 0) AS overspent_prev
  FROM months m LEFT JOIN income i ON i.budget_id = m.budget_id AND i.month = m.month
  LEFT JOIN exp e ON e.budget_id = m.budget_id AND e.month = m.month
)
SELECT budget_id, month, income::BIGINT AS income, budgeted::BIGINT AS budgeted,
  overspent_prev::BIGINT AS overspent_prev,
  sum(income + overspent_prev - budgeted) OVER (PARTITION BY budget_id ORDER BY month)::BIGINT AS to_budget
FROM per
"""


def tracking_balances(spark: SparkSession, base: str) -> DataFrame:
    return B.tracking_balances(
        _activity(spark, base), load(spark, base, "categories"), load(spark, base, "budget_months")
    )


TRACKING_BALANCES_SQL = "WITH RECURSIVE " + RESOLVED_LEDGER_CTE + ACTIVITY_CTE + """,
cells AS (
  SELECT a.budget_id, a.category, a.month, a.activity,
    coalesce(b.amount, 0)::BIGINT AS budgeted, coalesce(b.carry, false) AS carry_flag,
    coalesce(c.is_income, false) OR coalesce(c.group_is_income, false) AS income,
    row_number() OVER (PARTITION BY a.budget_id, a.category ORDER BY a.month) AS k
  FROM activity a JOIN categories c ON c.budget_id = a.budget_id AND c.id = a.category
  LEFT JOIN (SELECT budget_id, month, category, sum(amount) AS amount, bool_or(coalesce(carryover, false)) AS carry
             FROM budget_months GROUP BY ALL) b
    ON b.budget_id = a.budget_id AND b.category = a.category AND b.month = a.month
),
tracking(budget_id, category, month, k, budgeted, activity, leftover, carry_flag) AS (
  SELECT budget_id, category, month, k, budgeted, activity,
    CASE WHEN income THEN budgeted - activity ELSE budgeted + activity END, carry_flag
  FROM cells WHERE k = 1
  UNION ALL
  SELECT c.budget_id, c.category, c.month, c.k, c.budgeted, c.activity,
    CASE WHEN c.income THEN c.budgeted - c.activity ELSE c.budgeted + c.activity END
      + CASE WHEN t.carry_flag THEN t.leftover ELSE 0 END,
    c.carry_flag
  FROM tracking t JOIN cells c ON c.budget_id = t.budget_id AND c.category = t.category AND c.k = t.k + 1
)
SELECT budget_id, category, month, budgeted, activity, leftover::BIGINT AS leftover FROM tracking
"""


def tracking_month_summary(spark: SparkSession, base: str) -> DataFrame:
    return B.tracking_summary(tracking_balances(spark, base), load(spark, base, "categories"))


TRACKING_MONTH_SUMMARY_SQL = TRACKING_BALANCES_SQL.replace(
    "SELECT budget_id, category, month, budgeted, activity, leftover::BIGINT AS leftover FROM tracking", """,
t AS (
  SELECT t.*, coalesce(c.is_income, false) OR coalesce(c.group_is_income, false) AS earns,
    NOT coalesce(c.hidden, false) AS shown, NOT coalesce(c.group_hidden, false) AS group_shown
  FROM tracking t JOIN categories c ON c.budget_id = t.budget_id AND c.id = t.category
),
s AS (
  SELECT budget_id, month,
    coalesce(sum(budgeted) FILTER (shown AND NOT earns AND group_shown), 0)::BIGINT AS budgeted,
    coalesce(sum(activity) FILTER (shown AND NOT earns AND group_shown), 0)::BIGINT AS spent,
    coalesce(sum(leftover) FILTER (shown AND NOT earns AND group_shown), 0)::BIGINT AS leftover,
    coalesce(sum(budgeted) FILTER (shown AND earns), 0)::BIGINT AS budgeted_income,
    coalesce(sum(activity) FILTER (shown AND earns), 0)::BIGINT AS income
  FROM t GROUP BY ALL
)
SELECT *, budgeted_income - budgeted AS planned_savings, income + spent AS real_savings FROM s
""")


def start_budget_month(spark: SparkSession, base: str) -> DataFrame:
    """Copy December's budget to January 2025 and write the new monthly budgets."""
    months = load(spark, base, "budget_months")
    copied = B.copy_month(months, load(spark, base, "categories"), REPORT_END, SUGGESTION_MONTH)
    write_table(B.with_month_amounts(months, copied, SUGGESTION_MONTH), "budget_months")
    return copied


START_BUDGET_MONTH_SQL = """
WITH m AS (
  SELECT budget_id, category, month, amount,
    row_number() OVER (PARTITION BY budget_id, category, month ORDER BY id) AS nth
  FROM budget_months
)
SELECT d.budget_id, d.category, j.amount AS old_amount, coalesce(d.amount, 0)::BIGINT AS amount
FROM m d LEFT JOIN m j ON j.budget_id = d.budget_id AND j.category = d.category
  AND j.month = DATE '2025-01-01' AND j.nth = 1
WHERE d.month = DATE '2024-12-01' AND d.nth = 1 AND EXISTS (
  SELECT 1 FROM categories c WHERE c.budget_id = d.budget_id AND c.id = d.category
    AND NOT (coalesce(c.tombstone, false) OR coalesce(c.is_income, false) OR coalesce(c.group_is_income, false)
             OR coalesce(c.hidden, false) OR coalesce(c.group_hidden, false)))
"""


def budget_group_rollup(spark: SparkSession, base: str) -> DataFrame:
    return B.group_rollup(_envelope(spark, base), load(spark, base, "categories"))


BUDGET_GROUP_ROLLUP_SQL = "WITH RECURSIVE " + RESOLVED_LEDGER_CTE + ENVELOPE_CTE + """
SELECT e.budget_id, c.group_id, min(c.group_name) AS group_name, e.month,
  sum(e.budgeted)::BIGINT AS budgeted, sum(e.activity)::BIGINT AS activity,
  sum(e.leftover)::BIGINT AS leftover
FROM envelope e JOIN categories c ON c.budget_id = e.budget_id AND c.id = e.category
GROUP BY e.budget_id, c.group_id, e.month
"""

SUGGESTION_MONTH = dt.date(2025, 1, 1)


def budget_from_average(spark: SparkSession, base: str) -> DataFrame:
    return B.budget_from_average(_activity(spark, base), load(spark, base, "categories"), SUGGESTION_MONTH, 3)


BUDGET_FROM_AVERAGE_SQL = "WITH " + RESOLVED_LEDGER_CTE + ACTIVITY_CTE + """
SELECT a.budget_id, a.category,
  (-floor(sum(CASE WHEN a.month BETWEEN DATE '2024-10-01' AND DATE '2024-12-01' THEN a.activity ELSE 0 END)
          / 3.0 + 0.5))::BIGINT AS suggested
FROM activity a JOIN expense_categories e ON e.budget_id = a.budget_id AND e.category = a.category
GROUP BY a.budget_id, a.category
"""

REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 12, 1)


def budget_vs_spend(spark: SparkSession, base: str) -> DataFrame:
    env = B.previous_overspend(_envelope(spark, base))
    in_range = F.col("month").between(F.lit(REPORT_START), F.lit(REPORT_END))
    return env.where(in_range).select(
        "budget_id", "category", "month", "budgeted",
        F.col("activity").alias("spent"), F.col("leftover").alias("balance"),
        F.when(F.col("month") == F.lit(REPORT_START), F.lit(0)).otherwise(F.col("overspend_adjustment"))
        .cast("bigint").alias("overspend_adjustment"),
    )


BUDGET_VS_SPEND_SQL = "WITH RECURSIVE " + RESOLVED_LEDGER_CTE + ENVELOPE_CTE + """,
adj AS (
  SELECT *, lag(leftover) OVER (PARTITION BY budget_id, category ORDER BY month) AS pl,
    lag(carry_flag) OVER (PARTITION BY budget_id, category ORDER BY month) AS pc
  FROM envelope
)
SELECT budget_id, category, month, budgeted, activity AS spent, leftover::BIGINT AS balance,
  (CASE WHEN month = DATE '2024-01-01' THEN 0 WHEN pl < 0 AND NOT pc THEN pl ELSE 0 END)::BIGINT
    AS overspend_adjustment
FROM adj WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'
"""


def typical_expense(spark: SparkSession, base: str) -> DataFrame:
    return B.typical_expense(_activity(spark, base), load(spark, base, "categories"), REPORT_START, REPORT_END)


TYPICAL_EXPENSE_SQL = "WITH " + RESOLVED_LEDGER_CTE + ACTIVITY_CTE + """,
keys AS (
  SELECT DISTINCT a.budget_id, a.category FROM activity a
  JOIN expense_categories e ON e.budget_id = a.budget_id AND e.category = a.category
),
vals AS (
  SELECT k.budget_id, k.category, -coalesce(a.activity, 0)::DOUBLE AS v
  FROM keys k CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01',
                                                        INTERVAL 1 MONTH))::DATE AS month) m
  LEFT JOIN activity a ON a.budget_id = k.budget_id AND a.category = k.category AND a.month = m.month
),
stats AS (SELECT budget_id, category, avg(v) AS mean, median(v) AS med FROM vals GROUP BY ALL),
dev AS (SELECT v.*, abs(v.v - s.med) AS d FROM vals v JOIN stats s USING (budget_id, category)),
mad AS (SELECT budget_id, category, median(d) AS mad FROM dev GROUP BY ALL),
robust AS (
  SELECT d.budget_id, d.category, median(d.v) AS robust_median FROM dev d JOIN mad m USING (budget_id, category)
  WHERE m.mad = 0 OR d.d <= 3 * 1.4826 * m.mad GROUP BY ALL
)
SELECT s.budget_id, s.category, s.mean, s.med AS median, r.robust_median
FROM stats s LEFT JOIN robust r USING (budget_id, category)
"""


def extract_goals(spark: SparkSession, base: str) -> DataFrame:
    return G.extract_goals(load(spark, base, "categories"))


EXTRACT_GOALS_SQL = """
WITH lines AS (
  SELECT budget_id, id AS category, generate_subscripts(l, 1) AS line_no,
    regexp_replace(unnest(l), '^\\s+|\\s+$', '', 'g') AS line
  FROM (SELECT budget_id, id, string_split(note, chr(10)) AS l FROM categories
        WHERE NOT coalesce(tombstone, false) AND note IS NOT NULL)
),
tok AS (
  SELECT *, regexp_extract(line, '^(\\S+)', 1) AS first_token,
    regexp_replace(regexp_replace(line, '^\\S+', ''), '^\\s+|\\s+$', '', 'g') AS body
  FROM lines
)
SELECT budget_id, category, line_no::INT AS line_no,
  CASE WHEN starts_with(first_token, '#templ') THEN 'template'
       WHEN starts_with(first_token, '#goa') THEN 'goal' ELSE 'cleanup' END AS directive,
  CASE WHEN regexp_full_match(first_token, '#template-[0-9]+') THEN TRY_CAST(substr(first_token, 11) AS INT) END
    AS priority,
  body,
  NOT (first_token IN ('#template', '#goal', '#cleanup') OR regexp_full_match(first_token, '#template-[0-9]+'))
    OR (first_token = '#goal' AND NOT regexp_full_match(body, '-?[0-9]+(\\.[0-9]+)?')) AS is_error
FROM tok
WHERE starts_with(first_token, '#templ') OR starts_with(first_token, '#goa') OR starts_with(first_token, '#clean')
"""


TEMPLATE_MONTH = dt.date(2025, 1, 1)
G_PREV_MONTH = dt.date(2024, 12, 1)
CLEANUP_MONTH = dt.date(2024, 12, 1)


def run_goal_templates(spark: SparkSession, base: str) -> DataFrame:
    """Budget for January 2025 from each category's goal templates.

    Requests come from the template lines; they are funded in priority
    order from the money left to budget, priority 0 always in full.  The
    long-term goal of ``#goal`` lines is reported next to the budget.
    """
    return _funded_templates(spark, base, *_written_envelope(spark, base))


def _written_envelope(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Activity and envelopes per category and month, written once for jobs that read them many times."""
    activity = write_table(_activity(spark, base), "category_activity")
    return activity, write_table(_envelope(spark, base, activity), "envelopes")


def _funded_templates(spark: SparkSession, base: str, activity: DataFrame, env: DataFrame) -> DataFrame:
    categories = load(spark, base, "categories")
    prev = F.lit(G_PREV_MONTH)
    carried = env.where((F.col("month") == prev) & (F.col("leftover") > 0)).select(
        "budget_id", "category", F.col("leftover").alias("carried")
    )
    summary = B.envelope_summary(activity, env, categories)
    income = summary.where(F.col("month") == F.lit(TEMPLATE_MONTH)).select("budget_id", F.greatest(F.col("income"), F.lit(0)).alias("income"))
    available = summary.where(F.col("month") == F.lit(TEMPLATE_MONTH)).select(
        "budget_id", F.greatest(F.col("to_budget"), F.lit(0)).alias("available")
    )
    month_end = F.last_day(F.lit(TEMPLATE_MONTH))
    schedules = load(spark, base, "schedules").where(F.col("name").isNotNull())
    due = (
        _occurrences(spark, base).where(F.col("date").between(F.lit(TEMPLATE_MONTH), month_end))
        .join(schedules.select("budget_id", F.col("id").alias("schedule_id"), "name", "amount"), ["budget_id", "schedule_id"])
        .groupBy("budget_id", F.col("name").alias("_schedule_name"))
        .agg(F.sum(F.abs("amount")).alias("_due"))
    )
    goals = G.extract_goals(categories)
    requests = G.template_requests(goals, carried, activity, income, due, TEMPLATE_MONTH)
    order = categories.select("budget_id", F.col("id").alias("category"), "sort_order")
    funded = G.allocate_by_priority(requests, available, order)
    long_goals = goals.where((F.col("directive") == "goal") & ~F.col("is_error")).groupBy("budget_id", "category").agg(
        F.max(F.floor(F.col("body").cast("double") * 100)).cast("bigint").alias("goal")
    )
    return funded.join(long_goals, ["budget_id", "category"], "left").select(
        "budget_id", "category", F.lit(TEMPLATE_MONTH).alias("month"), "priority", "requested", "budgeted", "goal"
    )



def month_end_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """End of December 2024: drain sources, cover overspending, fill sinks."""
    categories = load(spark, base, "categories")
    activity = _activity(spark, base)
    env = _envelope(spark, base, activity)
    at_end = F.col("month") == F.lit(CLEANUP_MONTH)
    available = B.envelope_summary(activity, env, categories).where(at_end).select("budget_id", F.col("to_budget").alias("available"))
    order = categories.select("budget_id", F.col("id").alias("category"), "sort_order")
    moves = G.month_end_cleanup(env.where(at_end), G.cleanup_roles(G.extract_goals(categories)), order, available)
    return moves.withColumn("month", F.lit(CLEANUP_MONTH)).select("budget_id", "category", "month", "change")


def allocate_remainder(spark: SparkSession, base: str) -> DataFrame:
    """Share what is left after January's templates among long-term goals.

    Every category with a ``#goal`` line takes part with weight 1, up to
    what it still needs to reach its goal from December's balance.
    """
    categories = load(spark, base, "categories")
    activity, env = _written_envelope(spark, base)
    goals = G.extract_goals(categories).where((F.col("directive") == "goal") & ~F.col("is_error"))
    targets = goals.groupBy("budget_id", "category").agg(F.max(F.floor(F.col("body").cast("double") * 100)).alias("_goal"))
    held = env.where(F.col("month") == F.lit(G_PREV_MONTH)).select("budget_id", "category", F.greatest("leftover", F.lit(0)).alias("_held"))
    wanted = targets.join(held, ["budget_id", "category"], "left").select(
        "budget_id", "category", F.lit(1.0).alias("weight"),
        F.greatest(F.col("_goal") - F.coalesce("_held", F.lit(0)), F.lit(0)).cast("double").alias("limit"),
    )
    funded = _funded_templates(spark, base, activity, env).groupBy("budget_id").agg(F.sum("budgeted").alias("_funded"))
    summary = B.envelope_summary(activity, env, categories).where(F.col("month") == F.lit(TEMPLATE_MONTH))
    available = summary.join(funded, "budget_id", "left").select(
        "budget_id", F.greatest(F.col("to_budget") - F.coalesce("_funded", F.lit(0)), F.lit(0)).cast("double").alias("available")
    )
    return G.allocate_remainder(wanted, available).withColumn("month", F.lit(TEMPLATE_MONTH))


def budget_move_funds(spark: SparkSession, base: str) -> DataFrame:
    """December 2024 cover moves: every overspent expense category without
    carryover asks its budget's best-funded category to cover it, in
    category order; the moves are applied with their caps."""
    categories = load(spark, base, "categories")
    activity = _activity(spark, base)
    env = _envelope(spark, base, activity).where(F.col("month") == F.lit(CLEANUP_MONTH))
    order = categories.select("budget_id", F.col("id").alias("category"), "sort_order")
    richest = env.where(F.col("leftover") > 0).groupBy("budget_id").agg(
        F.max_by("category", F.struct("leftover", "category")).alias("from_category")
    )
    short = env.where((F.col("leftover") < 0) & ~F.col("carryover")).join(order, ["budget_id", "category"], "left")
    w = Window.partitionBy("budget_id").orderBy(F.col("sort_order").asc_nulls_last(), "category")
    moves = short.join(richest, "budget_id").select(
        "budget_id", F.row_number().over(w).alias("seq"), F.lit("cover").alias("kind"), "from_category",
        F.col("category").alias("to_category"), (-F.col("leftover")).alias("amount"),
    )
    summary = B.envelope_summary(activity, env, categories).where(F.col("month") == F.lit(CLEANUP_MONTH))
    available = summary.select("budget_id", F.col("to_budget").alias("available"))
    return G.move_funds(moves, env.select("budget_id", "category", "leftover"), available).withColumn(
        "month", F.lit(CLEANUP_MONTH)
    )
