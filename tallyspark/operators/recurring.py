"""Payments that recur: found by the dates on which a schedule would fall.

Every pattern is a set of date series, such as "every second Tuesday" or "the
14th of each month", whose dates are numbered.  A payment counts for each
series that has a date at most ``SLACK`` days away, whatever else was bought in
between.  A payee's series with several numbers in a row is a schedule.

Payments are first reduced to one per date of a series, so what has to be put
in order is bounded by the calendar and not by how often a payee is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLACK = 2
_PAYEE = ["budget_id", "payee"]


def series_dates(day: Column) -> Column:
    """All series with a date on ``day``, as ``(pattern, series, slot)``; slots number a series' dates."""
    n = F.unix_date(day)
    month = F.year(day) * 12 + F.month(day)
    weekday, nth = F.weekday(day), F.floor((F.dayofmonth(day) - 1) / 7).cast("int")

    def entry(pattern: Column | str, series: Column, slot: Column) -> Column:
        name = F.lit(pattern) if isinstance(pattern, str) else pattern
        return F.struct(name.alias("pattern"), series.cast("int").alias("series"), slot.cast("int").alias("slot"))

    twice = F.when(nth % 2 == 0, F.lit("first_and_third_weekday")).otherwise(F.lit("second_and_fourth_weekday"))
    return F.array_compact(F.array(
        entry("weekly", F.pmod(n, F.lit(7)), F.floor(n / 7)),
        entry("fortnightly", F.pmod(n, F.lit(14)), F.floor(n / 14)),
        # Every month has 28 days; later ones are covered by the month's end.
        F.when(F.dayofmonth(day) <= 28, entry("monthly", F.dayofmonth(day), month)),
        F.when(day == F.last_day(day), entry("month_end", F.lit(0), month)),
        F.when(nth < 4, entry(twice, weekday, month * 2 + F.floor(nth / 2))),
    ))


def _near_dates(rows: DataFrame) -> DataFrame:
    """Each payment with every series date near it: adds ``day, off, pattern, series, slot``."""
    near = rows.withColumn("off", F.explode(F.array(*[F.lit(i) for i in range(-SLACK, SLACK + 1)])))
    near = near.withColumn("day", F.date_add("date", F.col("off"))).withColumn("off", F.abs("off"))
    return near.withColumn("_s", F.explode(series_dates(F.col("day")))).select(*near.columns, "_s.*")


def discover_recurring(rows: DataFrame, min_occurrences: int = 3, tolerance: float = 0.075) -> DataFrame:
    """The best schedule per payee, where its payments follow one.

    ``rows`` has ``(budget_id, payee, id, date, amount)``.  A schedule needs
    ``min_occurrences`` dates in a row with payments of like amounts: amounts
    within the tolerance always count as like, those twice as far apart never.
    It scores ``1 / (days off + 1)`` per date.  ``first_date`` and
    ``last_date`` are the schedule's own dates.
    """
    # Two sets of amount steps, shifted by half a step: like amounts share a step in one of them.
    step = 2 * math.log1p(tolerance)
    size = F.log(F.abs("amount").cast("double")) / step
    steps = F.array(*[F.struct(F.lit(i).alias("shift"), F.floor(size + i / 2).alias("step")) for i in (0, 1)])
    t = rows.where((F.col("amount") != 0) & F.col("date").isNotNull() & F.col("payee").isNotNull())
    t = _near_dates(t.withColumn("_a", F.explode(steps)))
    series = [*_PAYEE, "pattern", "series", "_sign", "_a"]
    dates = t.groupBy(*_PAYEE, "pattern", "series", F.signum("amount").alias("_sign"), "_a", "slot", "day").agg(
        F.min(F.struct("off", "amount")).alias("_m"))
    w = Window.partitionBy(*series).orderBy("slot")
    runs = dates.withColumn("_run", F.col("slot") - F.row_number().over(w)).groupBy(*series, "_run").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(1.0 / (F.col("_m.off") + 1)).alias("score"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.avg("_m.amount").alias("mean"),
    ).where(F.col("occurrences") >= min_occurrences)
    best = runs.groupBy(*_PAYEE).agg(
        F.max(F.struct("score", "occurrences", "last_date", "pattern", "first_date", "mean")).alias("_b"))
    return best.select(
        *_PAYEE, *[f"_b.{c}" for c in ("pattern", "occurrences", "score", "first_date", "last_date")],
        F.round("_b.mean").cast("bigint").alias("amount"),
    )


def backdate_recurring(found: DataFrame, rows: DataFrame, tolerance: float = 0.075) -> DataFrame:
    """Move each schedule's first date back while the payee has a matching payment one date earlier.

    ``found`` has ``(budget_id, payee, pattern, first_date, amount)``.  A
    payment matches within ``SLACK`` days and the amount tolerance; the first
    date without one ends the search.
    """
    own = F.filter(series_dates(F.col("first_date")), lambda s: s["pattern"] == F.col("pattern"))[0]
    f = found.withColumn("_own", own)
    wanted = f.select(*_PAYEE, F.col("pattern").alias("_pattern"), F.col("_own.series").alias("_series"),
                      F.col("_own.slot").alias("_first"), F.col("amount").alias("_amount"))
    payments = rows.select(*_PAYEE, "date", "amount").join(wanted, _PAYEE).where(
        F.abs(F.col("amount") - F.col("_amount")) <= F.abs("_amount") * tolerance)
    earlier = _near_dates(payments).where(
        (F.col("pattern") == F.col("_pattern")) & (F.col("series") == F.col("_series")) & (F.col("slot") < F.col("_first"))
    ).select(*_PAYEE, "pattern", "_first", "slot", "day").distinct()
    back = F.row_number().over(Window.partitionBy(*_PAYEE, "pattern").orderBy(F.desc("slot")))
    unbroken = earlier.withColumn("_k", back).where(F.col("_first") - F.col("slot") == F.col("_k"))
    reach = unbroken.groupBy(*_PAYEE, "pattern").agg(F.max("_k").alias("_k"), F.min("day").alias("_start"))
    return f.join(reach, [*_PAYEE, "pattern"], "left").select(
        *_PAYEE, "pattern", "first_date", F.coalesce("_k", F.lit(0)).alias("periods_back"),
        F.coalesce("_start", "first_date").alias("start_date"),
    )
