"""What users ask of their budgets: money held back, overspending carried over, purchases planned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ledger import flag


def carryover_flags(requests: DataFrame, months: DataFrame) -> DataFrame:
    """``(budget_id, category, month, carryover)`` from each category's first request on.

    A month follows the request made last among those for it or an earlier
    month.  ``months`` is the grid of ``(budget_id, category, month)``.
    """
    asked = requests.where((F.col("kind") == "carryover") & F.col("subject").isNotNull()).select(
        "budget_id", F.col("subject").alias("category"), F.trunc("date", "month").alias("month"),
        F.struct("requested_at", "id", flag("flag").alias("on")).alias("_request"), F.lit(False).alias("_grid"),
    )
    none = F.lit(None).cast(asked.schema["_request"].dataType)
    grid = months.join(asked.select("budget_id", "category").distinct(), ["budget_id", "category"], "left_semi").select(
        "budget_id", "category", "month", none.alias("_request"), F.lit(True).alias("_grid"))
    cells = asked.unionByName(grid).groupBy("budget_id", "category", "month").agg(
        F.max("_request").alias("_request"), F.max("_grid").alias("_grid"))
    so_far = Window.partitionBy("budget_id", "category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("_last", F.max("_request").over(so_far)).where("_grid AND _last IS NOT NULL").select(
        "budget_id", "category", "month", F.col("_last.on").alias("carryover"))


def budgets_with_carryover(budget_months: DataFrame, flags: DataFrame) -> DataFrame:
    """The budget table with requested flags; cells that it lacks are added without an amount."""
    keys = ["budget_id", "category", "month"]
    new = flags.select(*keys, F.col("carryover").alias("_flag"))
    t = budget_months.join(new, keys, "full_outer")
    values = {
        "carryover": F.coalesce("_flag", "carryover"),
        "id": F.coalesce("id", F.concat(F.date_format("month", "yyyyMM"), F.col("category"))),
        "amount": F.when(F.col("id").isNull(), F.lit(0)).otherwise(F.col("amount")),
    }
    return t.select(*[values.get(c, F.col(c)).cast(budget_months.schema[c].dataType).alias(c) for c in budget_months.columns])


def _held_after(held: Column, request: Column, free: Column) -> Column:
    """Money held after one more request: never below nothing, never above what is free."""
    wanted = F.greatest(held + F.coalesce(request["amount"], F.lit(0)), F.lit(0).cast("bigint"))
    return F.when(request["kind"] == "reset", F.lit(0).cast("bigint")).when(free > held, F.least(wanted, free)).otherwise(held)


def hold_money(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """The month summary with money held for the next month taken off ``to_budget``.

    A month's requests are carried out in the order they were made.  Held
    money is back the month after, so every month stands on its own and only
    the requests of one budget and month meet in one row.
    """
    asked = (
        requests.where(F.col("kind").isin("hold", "reset"))
        .groupBy("budget_id", F.trunc("date", "month").alias("month"))
        .agg(F.array_sort(F.collect_list(F.struct("requested_at", "id", "kind", "amount"))).alias("_asked"))
    )
    t = summary.join(asked, ["budget_id", "month"], "left")
    nothing = F.lit(0).cast("bigint")
    held = F.aggregate("_asked", nothing, lambda h, r: _held_after(h, r, F.col("to_budget")))
    t = t.withColumn("held", F.coalesce(held, nothing))
    return t.select("budget_id", "month", "income", "budgeted", "overspent_prev", "held",
                    (F.col("to_budget") - F.col("held")).alias("to_budget"))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def spend_down_goals(plans: DataFrame, envelopes: DataFrame, month: dt.date) -> DataFrame:
    """What each planned purchase needs in ``month``, when part of it is paid before its last month.

    Repeating plans move on until they are due in ``month`` or later.  Money
    saved is last month's leftover; once spending has begun it is what was
    there then, before that month's spending, and what was budgeted since.
    The rest is spread evenly over the months left, halves of a cent rounded up.
    """
    now = F.lit(month)
    late = F.greatest(_months(now) - _months(F.col("due")), F.lit(0))
    step = F.when(F.col("repeat_months") > 0, F.ceil(late / F.col("repeat_months")) * F.col("repeat_months")).otherwise(0)
    p = plans.where((F.col("kind") == "plan") & F.col("due").isNotNull()).withColumn("_step", step.cast("int")).select(
        "budget_id", F.col("id").alias("plan_id"), F.col("subject").alias("category"),
        F.add_months("date", F.col("_step")).alias("spend_from"), F.add_months("due", F.col("_step")).alias("due"),
        F.coalesce("amount", F.lit(0)).alias("_needed"),
    )
    begun = F.col("spend_from") < now
    at_start = F.when(F.col("month") == F.trunc("spend_from", "month"), F.col("leftover") - F.col("activity"))
    since = F.when((F.col("month") > F.col("spend_from")) & (F.col("month") < now), F.col("budgeted"))
    kept = F.when((F.col("leftover") > 0) | F.col("carryover"), F.col("leftover"))
    last = F.when(F.col("month") == F.add_months(now, -1), kept)
    saved = F.when(begun, F.coalesce(at_start, since)).otherwise(last)
    keys = ["budget_id", "plan_id", "category", "spend_from", "due"]
    t = p.join(envelopes, ["budget_id", "category"]).groupBy(*keys, "_needed").agg(
        F.coalesce(F.sum(saved), F.lit(0)).cast("bigint").alias("saved"))
    left = (_months(F.col("due")) - _months(now) + 1).cast("bigint")
    doubled = 2 * (F.col("_needed") - F.col("saved")) + left
    share = F.when(left > 0, ((doubled - F.pmod(doubled, 2 * left)) / (2 * left)).cast("bigint")).otherwise(0)
    return t.select(*keys, "saved", share.cast("bigint").alias("to_budget"))
