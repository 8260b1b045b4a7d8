"""Budget operators: category-month activity, envelope and tracking balances.

The envelope rollover looks recursive (each month's leftover depends on the
previous one) but reduces to two running aggregates over the dense
``(budget, category, month)`` grid.  With ``x = budgeted + activity`` and
``S`` its running sum, a negative leftover is forgotten at every month whose
carryover flag is off, so

    leftover[t] = S[t] - min(0, min(S[j] for j < t where not carryover[j]))

Windows are partitioned by ``(budget_id, category)`` and ordered by month, so
each window partition holds one category's months only, however large a
budget's ledger grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.amounts import round_half_up
from tallyspark.functions.dates import lit_date, month_start
from tallyspark.operators.ledger import flag, not_true, on_budget_accounts

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def budget_rows(resolved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows that feed the budget: not parents, categorized, on-budget account."""
    return resolved.where(~F.col("is_parent") & F.col("category").isNotNull()).join(
        on_budget_accounts(accounts), ["budget_id", "account"], "left_semi"
    )


def budget_month_spine(rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per budget: months from 3 before its first budget row to 12 after as-of.

    A budget whose rows all lie later has no months.
    """
    last = F.add_months(month_start(lit_date(as_of)), 12)
    first = F.add_months(month_start(F.min("date")), -3)
    # The upper end follows the lower one, so no row can hold a sequence that runs backwards.
    months = F.sequence("_first", F.greatest("_first", last), F.expr("INTERVAL 1 MONTH"))
    bounds = rows.groupBy("budget_id").agg(first.alias("_first"))
    return bounds.select("budget_id", F.explode(months).alias("month")).where(F.col("month") <= last)


def category_month_activity(
    resolved: DataFrame, categories: DataFrame, accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Zero-filled sum and count of budget rows per live category and month.

    The ledger is aggregated first (partial aggregation before the shuffle);
    only the small aggregate meets the dense category-month grid.
    """
    rows = budget_rows(resolved, accounts)
    agg = (
        rows.withColumn("month", month_start("date"))
        .groupBy("budget_id", "category", "month")
        .agg(F.sum("amount").alias("activity"), F.count(F.lit(1)).alias("n_rows"))
    )
    cats = categories.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("category")
    )
    grid = cats.join(budget_month_spine(rows, as_of), "budget_id")
    return grid.join(agg, ["budget_id", "category", "month"], "left").select(
        "budget_id", "category", "month",
        F.coalesce("activity", F.lit(0)).cast("bigint").alias("activity"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def _budget_cells(budget_months: DataFrame) -> DataFrame:
    return budget_months.groupBy("budget_id", "category", "month").agg(
        F.sum("amount").alias("budgeted"),
        F.max(flag("carryover").cast("int")).cast("boolean").alias("carryover"),
    )


def envelope_balances(activity: DataFrame, categories: DataFrame, budget_months: DataFrame) -> DataFrame:
    """Envelope budget for expense categories with rollover.

    Input is category-month activity; output adds budgeted, leftover and the
    month's carryover flag.
    """
    expense = categories.where(
        not_true("tombstone") & not_true("is_income") & not_true("group_is_income")
    ).select("budget_id", F.col("id").alias("category"))
    cells = activity.join(expense, ["budget_id", "category"], "left_semi").join(
        _budget_cells(budget_months), ["budget_id", "category", "month"], "left"
    )
    cells = cells.withColumns(
        {
            "budgeted": F.coalesce("budgeted", F.lit(0)).cast("bigint"),
            "carryover": flag("carryover"),
        }
    )
    w = Window.partitionBy("budget_id", "category").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = F.sum(F.col("budgeted") + F.col("activity")).over(running)
    cells = cells.withColumn("_s", s)
    floor_min = F.min(F.when(~F.col("carryover"), F.col("_s"))).over(before)
    leftover = F.col("_s") - F.least(F.lit(0), F.coalesce(floor_min, F.lit(0)))
    return cells.select(
        "budget_id", "category", "month", "budgeted", "activity",
        leftover.cast("bigint").alias("leftover"), "carryover",
    )


def previous_overspend(env: DataFrame) -> DataFrame:
    """Add ``overspend_adjustment``: last month's negative leftover when that
    month's carryover was off, else 0 (0 in the first month)."""
    w = Window.partitionBy("budget_id", "category").orderBy("month")
    prev_left = F.lag("leftover").over(w)
    prev_carry = F.lag("carryover").over(w)
    adj = F.when(prev_left.isNotNull() & (prev_left < 0) & ~prev_carry, prev_left).otherwise(0)
    return env.withColumn("overspend_adjustment", adj.cast("bigint"))


def envelope_summary(activity: DataFrame, env: DataFrame, categories: DataFrame) -> DataFrame:
    """Per budget and month: income, budgeted, last month's overspending and
    the running amount left to budget."""
    income_cats = categories.where(
        not_true("tombstone") & (flag("is_income") | flag("group_is_income"))
    ).select("budget_id", F.col("id").alias("category"))
    income = (
        activity.join(income_cats, ["budget_id", "category"], "left_semi")
        .groupBy("budget_id", "month")
        .agg(F.sum("activity").alias("income"))
    )
    exp = (
        previous_overspend(env)
        .groupBy("budget_id", "month")
        .agg(
            F.sum("budgeted").alias("budgeted"),
            F.sum("overspend_adjustment").alias("overspent_prev"),
        )
    )
    months = activity.select("budget_id", "month").distinct()
    out = months.join(income, ["budget_id", "month"], "left").join(exp, ["budget_id", "month"], "left")
    out = out.select(
        "budget_id", "month",
        F.coalesce("income", F.lit(0)).cast("bigint").alias("income"),
        F.coalesce("budgeted", F.lit(0)).cast("bigint").alias("budgeted"),
        F.coalesce("overspent_prev", F.lit(0)).cast("bigint").alias("overspent_prev"),
    )
    w = Window.partitionBy("budget_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn(
        "to_budget",
        F.sum(F.col("income") + F.col("overspent_prev") - F.col("budgeted")).over(w).cast("bigint"),
    )


def tracking_balances(activity: DataFrame, categories: DataFrame, budget_months: DataFrame) -> DataFrame:
    """Tracking budget: leftover is carried only across months with carryover.

    Income categories count activity against the budget with the opposite
    sign.  A run of carried months shares one running sum, so the recurrence
    is a running sum within runs that restart after every month without
    carryover.
    """
    kinds = categories.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("category"),
        (flag("is_income") | flag("group_is_income")).alias("_income"),
    )
    cells = activity.join(kinds, ["budget_id", "category"]).join(
        _budget_cells(budget_months), ["budget_id", "category", "month"], "left"
    )
    cells = cells.withColumns(
        {
            "budgeted": F.coalesce("budgeted", F.lit(0)).cast("bigint"),
            "carryover": flag("carryover"),
        }
    )
    w = Window.partitionBy("budget_id", "category").orderBy("month")
    starts_run = F.coalesce(~F.lag("carryover").over(w), F.lit(True))
    cells = cells.withColumn(
        "_run", F.sum(starts_run.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    y = F.when(F.col("_income"), F.col("budgeted") - F.col("activity")).otherwise(
        F.col("budgeted") + F.col("activity")
    )
    wr = Window.partitionBy("budget_id", "category", "_run").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return cells.select(
        "budget_id", "category", "month", "budgeted", "activity",
        F.sum(y).over(wr).cast("bigint").alias("leftover"),
    )


def group_rollup(env: DataFrame, categories: DataFrame) -> DataFrame:
    """Envelope totals per category group and month (hidden categories included)."""
    groups = categories.select(
        "budget_id", F.col("id").alias("category"), "group_id", "group_name"
    )
    return (
        env.join(groups, ["budget_id", "category"])
        .groupBy("budget_id", "group_id", "month")
        .agg(
            F.min("group_name").alias("group_name"),
            F.sum("budgeted").cast("bigint").alias("budgeted"),
            F.sum("activity").cast("bigint").alias("activity"),
            F.sum("leftover").cast("bigint").alias("leftover"),
        )
        .select("budget_id", "group_id", "group_name", "month", "budgeted", "activity", "leftover")
    )


def budget_from_average(
    activity: DataFrame, categories: DataFrame, month: dt.date, n_months: int = 3
) -> DataFrame:
    """Suggested budget: minus the half-up rounded mean spending of the
    previous ``n_months`` months (missing months count as 0)."""
    expense = categories.where(
        not_true("tombstone") & not_true("is_income") & not_true("group_is_income")
    ).select("budget_id", F.col("id").alias("category"))
    first = F.add_months(lit_date(month), -n_months)
    window = activity.join(expense, ["budget_id", "category"], "left_semi")
    sums = window.groupBy("budget_id", "category").agg(
        F.sum(
            F.when((F.col("month") >= first) & (F.col("month") < lit_date(month)), F.col("activity"))
            .otherwise(0)
        ).alias("_sum")
    )
    return sums.select(
        "budget_id", "category",
        (-round_half_up(F.col("_sum") / F.lit(n_months))).cast("bigint").alias("suggested"),
    )


def typical_expense(
    activity: DataFrame, categories: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Mean, median and outlier-robust median of monthly spending.

    Months in ``[start, end]`` are zero-filled; the robust median keeps the
    values within ``3 * 1.4826 * MAD`` of the median (all when MAD is 0).
    """
    expense = categories.where(
        not_true("tombstone") & not_true("is_income") & not_true("group_is_income")
    ).select("budget_id", F.col("id").alias("category"))
    keys = activity.join(expense, ["budget_id", "category"], "left_semi").select(
        "budget_id", "category"
    ).distinct()
    months = keys.select(
        "*",
        F.explode(F.sequence(lit_date(start), lit_date(end), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    vals = months.join(activity, ["budget_id", "category", "month"], "left").select(
        "budget_id", "category", (-F.coalesce("activity", F.lit(0))).cast("double").alias("v")
    )
    stats = vals.groupBy("budget_id", "category").agg(
        F.mean("v").alias("mean"), F.median("v").alias("median")
    )
    dev = vals.join(stats, ["budget_id", "category"]).withColumn(
        "_dev", F.abs(F.col("v") - F.col("median"))
    )
    mad = dev.groupBy("budget_id", "category").agg(F.median("_dev").alias("_mad"))
    kept = dev.join(mad, ["budget_id", "category"]).where(
        (F.col("_mad") == 0) | (F.col("_dev") <= F.lit(3 * 1.4826) * F.col("_mad"))
    )
    robust = kept.groupBy("budget_id", "category").agg(F.median("v").alias("robust_median"))
    return stats.join(robust, ["budget_id", "category"], "left").select(
        "budget_id", "category", "mean", "median", "robust_median"
    )


def tracking_summary(tracking: DataFrame, categories: DataFrame) -> DataFrame:
    """Tracking-budget totals per month over visible categories, with planned and real savings."""
    kinds = categories.select(
        "budget_id", F.col("id").alias("category"), not_true("hidden").alias("_shown"),
        (flag("is_income") | flag("group_is_income")).alias("_income"), not_true("group_hidden").alias("_group_shown"),
    )
    t = tracking.join(kinds, ["budget_id", "category"])
    earned = F.col("_shown") & F.col("_income")
    spent = F.col("_shown") & ~F.col("_income") & F.col("_group_shown")
    sums = {
        "budgeted": (spent, "budgeted"), "spent": (spent, "activity"), "leftover": (spent, "leftover"),
        "budgeted_income": (earned, "budgeted"), "income": (earned, "activity"),
    }
    out = t.groupBy("budget_id", "month").agg(
        *[F.sum(F.when(test, F.col(c)).otherwise(0)).cast("bigint").alias(name) for name, (test, c) in sums.items()]
    )
    return out.select(
        "*", (F.col("budgeted_income") - F.col("budgeted")).alias("planned_savings"),
        (F.col("income") + F.col("spent")).alias("real_savings"),
    )


def _first_amounts(budget_months: DataFrame, month: dt.date) -> DataFrame:
    """One budget row per category in ``month``: the one with the smallest id."""
    rows = budget_months.where(F.col("month") == F.lit(month))
    return rows.groupBy("budget_id", "category").agg(F.min(F.struct("id", "amount")).alias("_row"))


def copy_month(budget_months: DataFrame, categories: DataFrame, source: dt.date, target: dt.date) -> DataFrame:
    """Amounts of ``source`` to budget in ``target``, for visible expense categories budgeted in ``source``."""
    shown = categories.where(
        not_true("tombstone") & not_true("is_income") & not_true("group_is_income")
        & not_true("hidden") & not_true("group_hidden")
    ).select("budget_id", F.col("id").alias("category"))
    before = _first_amounts(budget_months, target).select("budget_id", "category", F.col("_row.amount").alias("old_amount"))
    return (
        _first_amounts(budget_months, source).join(shown, ["budget_id", "category"], "left_semi")
        .join(before, ["budget_id", "category"], "left")
        .select("budget_id", "category", "old_amount", F.coalesce("_row.amount", F.lit(0)).cast("bigint").alias("amount"))
    )


def with_month_amounts(budget_months: DataFrame, amounts: DataFrame, month: dt.date) -> DataFrame:
    """``budget_months`` with the amounts of ``month`` replaced; categories without a row there get one."""
    new = amounts.select("budget_id", "category", F.lit(month).alias("month"), F.col("amount").alias("_new"), F.lit(1).alias("_nth"))
    first = Window.partitionBy("budget_id", "category", "month").orderBy("id")
    t = budget_months.withColumn("_nth", F.row_number().over(first)).join(
        new, ["budget_id", "category", "month", "_nth"], "full_outer"
    )
    made = F.concat_ws("-", F.lit("bm"), F.col("category"), F.date_format("month", "yyyyMM"))
    values = {"id": F.coalesce("id", made), "amount": F.coalesce("_new", "amount")}
    return t.select(*[values.get(c, F.col(c)).alias(c) for c in budget_months.columns])
