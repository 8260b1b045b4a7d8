"""Derived ledger insights: money flow, learned payee categories, schedule
upkeep, recurring payments, replica comparison and dashboard metrics.

Each operator aggregates to one row per payee, category, schedule or minute
before any ranking, so windows run over small per-key tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import lit_date
from tallyspark.operators.imports import derived_id
from tallyspark.operators.ledger import flag, not_true
from tallyspark.operators.schedules import posted_amount


def money_flow(spend: DataFrame, categories: DataFrame, top_n: int = 15) -> DataFrame:
    """Flow edges ``Income -> group -> category`` of positive spending.

    ``spend`` has ``(budget_id, category, amount)`` with spending as
    negative amounts.  Per budget the ``top_n`` largest categories keep
    their own leaf; the rest of each group fold into one ``Other`` leaf,
    unless only one category would fold, which then stays itself.
    """
    names = categories.select(
        "budget_id", F.col("id").alias("category"), F.col("name").alias("category_name"), "group_id",
        F.col("group_name"),
    )
    per_cat = spend.groupBy("budget_id", "category").agg((-F.sum("amount")).alias("value")).where(F.col("value") > 0)
    per_cat = per_cat.join(names, ["budget_id", "category"])
    w = Window.partitionBy("budget_id").orderBy(F.col("value").desc(), F.col("category"))
    ranked = per_cat.withColumn("_r", F.row_number().over(w))
    folded = ranked.where(F.col("_r") > top_n)
    fold_size = folded.groupBy("budget_id", "group_id").agg(F.count(F.lit(1)).alias("_n"))
    leaves = ranked.join(fold_size, ["budget_id", "group_id"], "left").withColumn(
        "leaf",
        F.when((F.col("_r") <= top_n) | (F.coalesce("_n", F.lit(0)) == 1), F.col("category_name")).otherwise(F.lit("Other")),
    )
    to_leaf = leaves.groupBy("budget_id", "group_name", "leaf").agg(F.sum("value").alias("value")).select(
        "budget_id", F.col("group_name").alias("source"), F.col("leaf").alias("target"), "value", F.lit(2).alias("layer")
    )
    to_group = leaves.groupBy("budget_id", "group_name").agg(F.sum("value").alias("value")).select(
        "budget_id", F.lit("Income").alias("source"), F.col("group_name").alias("target"), "value", F.lit(1).alias("layer")
    )
    edges = to_group.unionByName(to_leaf)
    total = Window.partitionBy("budget_id", "layer")
    return edges.withColumn("share", F.col("value") / F.sum("value").over(total)).select(
        "budget_id", "layer", "source", "target", F.col("value").cast("bigint").alias("value"), "share"
    )


def learn_payee_categories(
    resolved: DataFrame, edited: DataFrame, payees: DataFrame, accounts: DataFrame, as_of: dt.date,
    window_days: int = 180, recent: int = 5, min_votes: int = 3,
) -> DataFrame:
    """Payee-to-category rules where a payee's latest rows agree.

    ``edited`` holds ``(budget_id, id, date)`` of rows whose category was
    edited.  For each edited payee, its latest ``recent`` rows in open
    accounts (payees that learn categories only) dated from ``window_days``
    before the oldest edit to ``window_days`` after ``as_of`` are taken; when
    one of them was edited and one category holds ``min_votes`` of them, a
    rule is proposed.
    """
    edits = edited.join(resolved.select("budget_id", "id", "payee"), ["budget_id", "id"])
    oldest = edits.groupBy("budget_id", "payee").agg(F.min("date").alias("_oldest"))
    learning = payees.where(F.coalesce("learn_categories", F.lit(True)) & not_true("tombstone")).select(
        "budget_id", F.col("id").alias("payee")
    )
    open_accts = accounts.where(not_true("closed") & not_true("tombstone")).select("budget_id", F.col("id").alias("account"))
    rows = (
        resolved.where(~F.col("is_parent"))
        .join(oldest, ["budget_id", "payee"])
        .join(learning, ["budget_id", "payee"], "left_semi")
        .join(open_accts, ["budget_id", "account"], "left_semi")
        .where(
            F.col("date").between(F.date_sub("_oldest", window_days), F.date_add(lit_date(as_of), window_days))
        )
    )
    w = Window.partitionBy("budget_id", "payee").orderBy(F.col("date").desc(), F.col("sort_order").desc_nulls_last(), F.col("id").desc())
    latest = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= recent)
    latest = latest.join(edited.select("budget_id", "id", F.lit(True).alias("_edited")), ["budget_id", "id"], "left")
    per = latest.groupBy("budget_id", "payee").agg(F.max(flag("_edited")).alias("_any_edit"))
    votes = latest.where(F.col("category").isNotNull()).groupBy("budget_id", "payee", "category").agg(
        F.count(F.lit(1)).alias("votes")
    )
    best = votes.groupBy("budget_id", "payee").agg(F.max(F.struct("votes", "category")).alias("_b"))
    out = best.join(per, ["budget_id", "payee"]).where(F.col("_any_edit") & (F.col("_b.votes") >= min_votes))
    return out.select(
        "budget_id", "payee", F.col("_b.category").alias("category"), F.col("_b.votes").alias("votes"),
        derived_id("rul-learn-", F.col("budget_id"), F.col("payee")).alias("rule_id"),
    )


def advance_schedules(schedules: DataFrame, status: DataFrame, occurrences: DataFrame, as_of: dt.date) -> DataFrame:
    """Schedule upkeep on ``as_of``.

    Due or missed schedules that post transactions get one uncleared row per
    occurrence from their next date up to ``as_of``; paid recurring
    schedules move to their first occurrence after the next date, and paid
    one-off schedules dated before ``as_of`` complete.
    """
    s = schedules.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("schedule_id"), "posts_transaction", "payee", "account",
        posted_amount().alias("amount"), (F.col("recurrence").isNull()).alias("one_off"),
    )
    st = status.join(s, ["budget_id", "schedule_id"])
    to_post = st.where(F.col("status").isin("due", "missed") & flag("posts_transaction"))
    posts = to_post.join(occurrences, ["budget_id", "schedule_id"]).where(
        (F.col("date") >= F.col("next_date")) & (F.col("date") <= lit_date(as_of))
    ).select(
        "budget_id", "schedule_id", F.lit("post").alias("action"), "date", "payee", "account", "amount",
        derived_id("sch-post-", F.col("schedule_id"), F.col("date").cast("string")).alias("transaction_id"),
        F.lit(None).cast("date").alias("new_next_date"),
    )
    paid = st.where(F.col("status") == "paid")
    following = occurrences.join(paid.select("budget_id", "schedule_id", "next_date"), ["budget_id", "schedule_id"]).where(
        F.col("date") > F.col("next_date")
    ).groupBy("budget_id", "schedule_id").agg(F.min("date").alias("_following"))
    moves = paid.where(~F.col("one_off")).join(following, ["budget_id", "schedule_id"], "left").select(
        "budget_id", "schedule_id",
        F.when(F.col("_following").isNull(), F.lit("complete")).otherwise(F.lit("advance")).alias("action"),
        F.lit(None).cast("date").alias("date"), "payee", "account", "amount",
        F.lit(None).cast("string").alias("transaction_id"), F.col("_following").alias("new_next_date"),
    )
    done = paid.where(F.col("one_off") & (F.col("next_date") < lit_date(as_of))).select(
        "budget_id", "schedule_id", F.lit("complete").alias("action"), F.lit(None).cast("date").alias("date"),
        "payee", "account", "amount", F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("date").alias("new_next_date"),
    )
    return posts.unionByName(moves).unionByName(done)


MESSAGE_FIELDS = ["timestamp", "dataset", "row_id", "column_name", "value"]


def replica_divergence(log_a: DataFrame, log_b: DataFrame) -> DataFrame:
    """The messages that only one of two replicas holds, with the earliest
    minute at which the budget's logs differ.

    Each replica first sums up every budget's day in one order-free hash.
    Messages are compared one by one only in days whose hashes differ.
    Returns ``budget_id``, ``diverged_minute``, ``held_by`` (``a`` or ``b``) and
    the message.  A message that arrived twice counts once.
    """
    day = F.substring("timestamp", 1, 10).alias("day")

    def days(log: DataFrame, side: str) -> DataFrame:
        hashes = log.select("budget_id", day, F.xxhash64(*MESSAGE_FIELDS).alias("h")).distinct()
        return hashes.groupBy("budget_id", "day").agg(F.bit_xor("h").alias(f"hash_{side}"), F.count("h").alias(f"n_{side}"))

    same = F.col("hash_a").eqNullSafe(F.col("hash_b")) & F.col("n_a").eqNullSafe(F.col("n_b"))
    differing = days(log_a, "a").join(days(log_b, "b"), ["budget_id", "day"], "full_outer").where(~same).select("budget_id", "day")
    both = log_a.select("budget_id", day, *MESSAGE_FIELDS, F.lit("a").alias("side")).unionByName(
        log_b.select("budget_id", day, *MESSAGE_FIELDS, F.lit("b").alias("side"))
    )
    alone = (
        both.join(differing, ["budget_id", "day"], "left_semi").groupBy("budget_id", *MESSAGE_FIELDS)
        .agg(F.min("side").alias("held_by"), F.max("side").alias("_last")).where(F.col("held_by") == F.col("_last"))
    )
    first = alone.groupBy("budget_id").agg(F.substring(F.min("timestamp"), 1, 16).alias("diverged_minute"))
    return alone.join(first, "budget_id").select("budget_id", "diverged_minute", "held_by", *MESSAGE_FIELDS)


def named_metrics(tx: DataFrame, budgets: DataFrame, definitions: list[dict]) -> DataFrame:
    """Dashboard values for saved metric definitions, per budget.

    A definition has ``name``, ``kind`` (``sum``, ``count`` or ``budgeted``)
    and a ``where`` Spark SQL condition over the ledger (or budget cells for
    ``budgeted``).  All ledger metrics come from one aggregation.
    """
    ledger_aggs, budget_aggs = [], []
    for d in definitions:
        cond = F.expr(d["where"])
        if d["kind"] == "sum":
            ledger_aggs.append(F.sum(F.when(cond, F.col("amount")).otherwise(0)).cast("double").alias(d["name"]))
        elif d["kind"] == "count":
            ledger_aggs.append(F.count_if(cond).cast("double").alias(d["name"]))
        elif d["kind"] == "budgeted":
            budget_aggs.append(F.sum(F.when(cond, F.col("amount")).otherwise(0)).cast("double").alias(d["name"]))
    parts = []
    if ledger_aggs:
        parts.append(tx.groupBy("budget_id").agg(*ledger_aggs))
    if budget_aggs:
        parts.append(budgets.groupBy("budget_id").agg(*budget_aggs))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "budget_id", "full_outer")
    names = [d["name"] for d in definitions]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names]))
    return out.select("budget_id", stacked.alias("_m")).select(
        "budget_id", F.col("_m.metric").alias("metric"), F.coalesce(F.col("_m.value"), F.lit(0.0)).alias("value")
    )
