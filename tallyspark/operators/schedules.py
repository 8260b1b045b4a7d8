"""Schedules: recurrence expansion, next dates, status and forecasts.

A recurrence is expanded in Spark, one schedule per row: the periods from
its start are exploded with ``sequence``, each period becomes one or more
candidate dates (a month may carry several day or weekday patterns), and
the end rules, weekend moves and reporting window are plain filters and
column expressions.  Expansion work is proportional to the number of
occurrences produced, never to the size of the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import lit_date, ymd_to_date
from tallyspark.operators.ledger import not_true

# Weekday codes of monthly patterns, with Spark's dayofweek numbers (Sunday = 1).
WEEKDAYS = {"SU": 1, "MO": 2, "TU": 3, "WE": 4, "TH": 5, "FR": 6, "SA": 7}


def active_schedules(schedules: DataFrame) -> DataFrame:
    return schedules.where(not_true("tombstone") & not_true("completed"))


def _nth_weekday(month: Column, dow: Column, n: Column) -> Column:
    """The n-th given weekday of a month (n = -1 is the last); null when the
    month has no such day."""
    first_dow = F.dayofweek(month)
    first = F.date_add(month, ((dow - first_dow + 7) % 7).cast("int"))
    last_day = F.last_day(month)
    last = F.date_sub(last_day, ((F.dayofweek(last_day) - dow + 7) % 7).cast("int"))
    forward = F.date_add(first, ((n - 1) * 7).cast("int"))
    backward = F.date_sub(last, ((-n - 1) * 7).cast("int"))
    d = F.when(n > 0, forward).when(n < 0, backward)
    return F.when(F.trunc(d, "month") == month, d)


def _pattern_date(month: Column, ptype: Column, value: Column) -> Column:
    """Date of one monthly pattern in a month."""
    dow = F.coalesce(*[F.when(ptype == code, F.lit(num)) for code, num in WEEKDAYS.items()])
    by_day = F.when(value == -1, F.last_day(month)).when(
        value > 0, ymd_to_date(F.year(month), F.month(month), value)
    )
    return F.when(ptype == "day", by_day).when(dow.isNotNull(), _nth_weekday(month, dow, value))


def expand_recurrences(schedules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(budget_id, schedule_id, date)`` for every occurrence of every
    active schedule within ``[start, end]``."""
    s = active_schedules(schedules)
    one_off = s.where(F.col("recurrence").isNull()).select(
        "budget_id", F.col("id").alias("schedule_id"), "date"
    )
    r = s.where(F.col("recurrence").isNotNull()).select(
        "budget_id", F.col("id").alias("schedule_id"), "recurrence.*"
    )
    step = F.greatest(F.coalesce(F.col("interval"), F.lit(1)), F.lit(1))
    # Generate periods past the window end so weekend moves back into it are seen.
    horizon = F.date_add(lit_date(end), 3)
    freq = F.col("frequency")
    span_days = F.datediff(horizon, F.col("start"))
    span_months = F.floor(F.months_between(horizon, F.trunc("start", "month")))
    n_periods = (
        F.when(freq == "daily", span_days / step)
        .when(freq == "weekly", span_days / (step * 7))
        .when(freq == "monthly", span_months / step)
        .when(freq == "yearly", span_months / (step * 12))
    )
    periods = r.withColumn("_k", F.explode(F.sequence(F.lit(0), F.greatest(F.floor(n_periods), F.lit(0)).cast("int"))))
    month_k = F.add_months(F.trunc("start", "month"), (F.col("_k") * step).cast("int"))
    has_patterns = F.coalesce(F.size("patterns"), F.lit(0)) > 0
    plain = (
        F.when(freq == "daily", F.array(F.date_add("start", (F.col("_k") * step).cast("int"))))
        .when(freq == "weekly", F.array(F.date_add("start", (F.col("_k") * step * 7).cast("int"))))
        .when(freq == "monthly", F.array(ymd_to_date(F.year(month_k), F.month(month_k), F.dayofmonth("start"))))
        .when(
            freq == "yearly",
            F.array(ymd_to_date(F.year("start") + F.col("_k") * step, F.month("start"), F.dayofmonth("start"))),
        )
    )
    patterned = F.transform("patterns", lambda p: _pattern_date(month_k, p["type"], p["value"]))
    dates = periods.select(
        "budget_id", "schedule_id", "start", "end_mode", "end_occurrences", "end_date", "skip_weekend",
        "weekend_solve_mode",
        F.explode(F.when((freq == "monthly") & has_patterns, patterned).otherwise(plain)).alias("date"),
    ).where(F.col("date").isNotNull() & (F.col("date") >= F.col("start")) & (F.col("date") <= horizon))
    dates = dates.distinct()
    nth = F.row_number().over(Window.partitionBy("budget_id", "schedule_id").orderBy("date"))
    dates = dates.withColumn("_n", nth).where(
        ~((F.col("end_mode") == "after_n_occurrences") & (F.col("_n") > F.coalesce("end_occurrences", F.lit(0))))
        & ~((F.col("end_mode") == "on_date") & (F.col("date") > F.col("end_date")))
    )
    dow = F.dayofweek("date")
    before = F.coalesce(F.col("weekend_solve_mode"), F.lit("after")) == "before"
    moved = (
        F.when(~F.coalesce("skip_weekend", F.lit(False)), F.col("date"))
        .when(dow == 7, F.when(before, F.date_sub("date", 1)).otherwise(F.date_add("date", 2)))
        .when(dow == 1, F.when(before, F.date_sub("date", 2)).otherwise(F.date_add("date", 1)))
        .otherwise(F.col("date"))
    )
    recurring = dates.select("budget_id", "schedule_id", moved.alias("date"))
    out = one_off.unionByName(recurring).where(F.col("date").between(lit_date(start), lit_date(end)))
    return out.distinct()


def next_dates(occurrences: DataFrame, as_of: dt.date) -> DataFrame:
    """First occurrence on or after ``as_of``, else the last one (exhausted)."""
    agg = occurrences.groupBy("budget_id", "schedule_id").agg(
        F.min(F.when(F.col("date") >= lit_date(as_of), F.col("date"))).alias("_next"),
        F.max("date").alias("_last"),
    )
    return agg.select(
        "budget_id", "schedule_id",
        F.coalesce("_next", "_last").alias("next_date"),
        F.col("_next").isNull().alias("exhausted"),
    )


def schedule_status(schedules: DataFrame, live: DataFrame, as_of: dt.date, horizon: int = 7) -> DataFrame:
    """Status of every live schedule on ``as_of``.

    A linked ledger row pays a schedule from two days before its next date on.
    The ledger is reduced to the latest linked date per schedule before it
    meets the schedules, so the join is one row per schedule.
    """
    linked = live.where(F.col("schedule").isNotNull()).groupBy("budget_id", F.col("schedule").alias("id")).agg(
        F.max("date").alias("_paid_date")
    )
    s = schedules.where(not_true("tombstone")).join(linked, ["budget_id", "id"], "left")
    paid = F.coalesce(F.col("_paid_date") >= F.date_sub("next_date", 2), F.lit(False))
    days = F.datediff("next_date", lit_date(as_of))
    status = (
        F.when(F.coalesce("completed", F.lit(False)), F.lit("completed"))
        .when(paid, F.lit("paid"))
        .when(days == 0, F.lit("due"))
        .when(days.between(1, horizon), F.lit("upcoming"))
        .when(days < 0, F.lit("missed"))
        .otherwise(F.lit("scheduled"))
    )
    return s.select("budget_id", F.col("id").alias("schedule_id"), "next_date", status.alias("status"))


def posted_amount() -> Column:
    """What a schedule posts: its amount, or the middle of an amount range."""
    middle = F.floor((F.col("amount") + F.col("amount_max")) / 2.0 + 0.5)
    return F.when(F.col("amount_op") == "isbetween", middle).otherwise(F.col("amount")).cast("bigint")


def forecast(schedules: DataFrame, occurrences: DataFrame, status: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Preview rows of active schedules from ``start`` to ``end``; the first
    one is left out when the schedule is already paid."""
    s = active_schedules(schedules).select(
        "budget_id", F.col("id").alias("schedule_id"), F.col("next_date").alias("_next"), "payee", "account",
        posted_amount().alias("amount"),
    )
    occ = occurrences.where(F.col("date").between(lit_date(start), lit_date(end))).join(s, ["budget_id", "schedule_id"])
    occ = occ.where(F.col("_next").isNull() | (F.col("date") >= F.col("_next")))
    paid = status.where(F.col("status") == "paid").select("budget_id", "schedule_id", F.lit(True).alias("_paid"))
    w = Window.partitionBy("budget_id", "schedule_id").orderBy("date")
    occ = occ.join(paid, ["budget_id", "schedule_id"], "left").withColumn("_n", F.row_number().over(w))
    return occ.where(~(F.coalesce("_paid", F.lit(False)) & (F.col("_n") == 1))).select(
        "budget_id", "schedule_id", "date", "payee", "account", "amount"
    )


def projected_balances(forecast: DataFrame, payees: DataFrame, balances: DataFrame) -> DataFrame:
    """Balance of every account after each day with forecast rows.

    A forecast row to a transfer payee also changes the other account by the
    opposite amount.
    """
    other = payees.where(F.col("transfer_acct").isNotNull()).select("budget_id", F.col("id").alias("payee"), "transfer_acct")
    amount = F.coalesce("amount", F.lit(0))
    mirrored = forecast.join(other, ["budget_id", "payee"]).select(
        "budget_id", F.col("transfer_acct").alias("account"), "date", (-amount).alias("change")
    )
    days = forecast.select("budget_id", "account", "date", amount.alias("change")).unionByName(mirrored).groupBy(
        "budget_id", "account", "date"
    ).agg(F.sum("change").cast("bigint").alias("change"))
    so_far = Window.partitionBy("budget_id", "account").orderBy("date")
    return days.join(balances.select("budget_id", "account", "balance"), ["budget_id", "account"]).select(
        "budget_id", "account", "date", "change",
        (F.col("balance") + F.sum("change").over(so_far)).cast("bigint").alias("balance"),
    )
