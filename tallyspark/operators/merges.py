"""Merging payees and categories on users' requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.imports import derived_id
from tallyspark.operators.ledger import flag, not_true
from tallyspark.session import cut_lineage

_KEY = ["kind", "budget_id", "source"]


def mergeable_rows(payees: DataFrame, categories: DataFrame) -> DataFrame:
    """All payees and categories as ``(kind, budget_id, id, target_id, tombstone, side)``.

    Rows may merge only within their ``side``: ordinary payees, income
    categories or expense categories.  Transfer payees have no side.
    """
    p = payees.select(
        F.lit("payee").alias("kind"), "budget_id", "id", "target_id", "tombstone",
        F.when(F.col("transfer_acct").isNull(), F.lit("ordinary")).alias("side"),
    )
    c = categories.select(
        F.lit("category").alias("kind"), "budget_id", "id", "target_id", "tombstone",
        F.when(flag("is_income"), F.lit("income")).otherwise(F.lit("expense")).alias("side"),
    )
    return p.unionByName(c)


def accepted_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """The latest valid request per source, as ``(kind, budget_id, source, to)``."""
    alive = rows.where(not_true("tombstone") & F.col("side").isNotNull())
    ends = {
        end: alive.select("kind", "budget_id", F.col("id").alias(end), F.col("side").alias(f"_{end}_side"))
        for end in ("source", "target")
    }
    valid = (
        requests.where(F.col("source") != F.col("target"))
        .join(ends["source"], ["kind", "budget_id", "source"]).join(ends["target"], ["kind", "budget_id", "target"])
        .where(F.col("_source_side") == F.col("_target_side"))
    )
    return valid.groupBy(*_KEY).agg(F.max(F.struct("requested_at", "id", "target")).alias("_last")).select(
        *_KEY, F.col("_last.target").alias("to")
    )


def _chain_ends(steps: DataFrame) -> DataFrame:
    """Follow every chain of steps: each join doubles how far all of them have come.

    A chain ends at a row without a step of its own; one that leads into a
    circle stops somewhere on that circle.
    """
    far = steps
    for _ in range(steps.count().bit_length()):
        onward = far.select("kind", "budget_id", F.col("source").alias("to"), F.col("to").alias("_on"))
        far = cut_lineage(
            far.join(onward, ["kind", "budget_id", "to"], "left").select(*_KEY, F.coalesce("_on", "to").alias("to"))
        )
    return far


def final_targets(steps: DataFrame) -> DataFrame:
    """``steps`` with each source's final target; steps that form a circle are left out.

    After as many jumps as there are steps, the rows of a circle have each
    landed on another one of it, and all other chains are at their end.
    """
    steps = cut_lineage(steps)
    landed = _chain_ends(steps).select("kind", "budget_id", F.col("to").alias("source")).distinct()
    return _chain_ends(cut_lineage(steps.join(landed, _KEY, "left_anti")))


def redirected(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with merged sources deleted and every redirect to one of them renewed."""
    own = merged.select("kind", "budget_id", F.col("source").alias("id"), F.col("to").alias("_own"))
    old = merged.select("kind", "budget_id", F.col("source").alias("target_id"), F.col("to").alias("_renewed"))
    t = rows.join(own, ["kind", "budget_id", "id"], "left").join(old, ["kind", "budget_id", "target_id"], "left")
    return t.select(
        "kind", "budget_id", "id", F.coalesce("_own", "_renewed", "target_id").alias("target_id"),
        F.when(F.col("_own").isNotNull(), F.lit(True)).otherwise(F.col("tombstone")).alias("tombstone"),
    )


def with_redirects(table: DataFrame, changed: DataFrame, kind: str) -> DataFrame:
    """A payees or categories table with the new ``target_id`` and ``tombstone``."""
    new = changed.where(F.col("kind") == kind).select("budget_id", "id", "target_id", "tombstone")
    return table.drop("target_id", "tombstone").join(new, ["budget_id", "id"]).select(*table.columns)


def rules_with_merges(rules: DataFrame, merged: DataFrame) -> DataFrame:
    """Rules whose conditions and actions name final targets instead of merged ids."""
    parts = F.explode(F.concat(F.coalesce("conditions", F.array()), F.coalesce("actions", F.array())))
    named = rules.select("budget_id", F.col("id").alias("rule_id"), parts.alias("_part")).where(
        F.col("_part.field").isin("payee", "category")
    ).select(
        "budget_id", "rule_id", F.col("_part.field").alias("kind"),
        F.explode(F.regexp_extract_all("_part.value", F.lit('"([^"]+)"'), 1)).alias("source"),
    ).distinct()
    swaps = named.join(merged, _KEY).groupBy("budget_id", F.col("rule_id").alias("id")).agg(
        F.collect_list(F.struct("kind", "source", "to")).alias("_swaps")
    )

    def renamed(part: Column) -> Column:
        own = F.filter("_swaps", lambda s: s["kind"] == part["field"])
        value = F.aggregate(own, part["value"], lambda v, s: F.replace(
            v, F.concat(F.lit('"'), s["source"], F.lit('"')), F.concat(F.lit('"'), s["to"], F.lit('"'))
        ))
        return part.withField("value", value)

    t = rules.join(swaps, ["budget_id", "id"], "left")
    return t.select(*[
        F.when(F.col("_swaps").isNull(), F.col(c)).otherwise(F.transform(c, renamed)).alias(c)
        if c in ("conditions", "actions") else F.col(c)
        for c in rules.columns
    ])


def budgets_with_merges(budget_months: DataFrame, merged: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly budgets with those of merged expense categories added to their final target's.

    The target's row with the smallest id takes the sum; a month that it
    lacks gets a new row.  The merged categories' own rows stay as they are.
    """
    expense = categories.where(not_true("is_income")).select("budget_id", F.col("id").alias("source"))
    moves = merged.where(F.col("kind") == "category").join(expense, ["budget_id", "source"])
    extra = budget_months.join(
        moves.select("budget_id", F.col("source").alias("category"), "to"), ["budget_id", "category"]
    ).groupBy("budget_id", F.col("to").alias("category"), "month").agg(F.sum("amount").alias("_extra"))
    first = Window.partitionBy("budget_id", "category", "month").orderBy("id")
    kept = budget_months.withColumn("_nth", F.row_number().over(first))
    t = kept.join(extra.withColumn("_nth", F.lit(1)), ["budget_id", "category", "month", "_nth"], "full_outer")
    return t.select(*[
        F.when(F.col("_extra").isNull(), F.col("amount")).otherwise(
            F.coalesce("amount", F.lit(0)) + F.col("_extra")
        ).cast("bigint").alias(c) if c == "amount"
        else F.coalesce("id", derived_id("bm-merge-", F.col("budget_id"), F.col("category"), F.col("month").cast("string"))).alias(c)
        if c == "id" else F.col(c)
        for c in budget_months.columns
    ])
