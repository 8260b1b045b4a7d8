"""Split transactions: parents whose edits reach their children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ledger import flag, not_true

_INHERITED = ["account", "date", "cleared"]


def update_split_families(old: DataFrame, new: DataFrame, edited: DataFrame) -> DataFrame:
    """Rows of every split family with an edited row, after the parent's edits reached the children.

    ``old`` and ``new`` are the ledger before and after the edits, ``edited``
    the ``(budget_id, id)`` of edited rows.  Children take account, date and
    cleared from their parent, and its payee unless theirs was chosen apart.
    ``difference`` is what the parts lack to the parent's amount.  A parent
    without children left becomes an ordinary row.
    """
    children = new.where(flag("is_child") & F.col("parent_id").isNotNull())
    touched = edited.select("budget_id", "id").distinct()
    families = touched.union(
        children.join(touched, ["budget_id", "id"], "left_semi").select("budget_id", "parent_id")
    ).distinct()
    before = old.select("budget_id", "id", F.col("payee").alias("_old_payee"))
    parents = (
        new.where(flag("is_parent") & not_true("tombstone")).join(families, ["budget_id", "id"], "left_semi")
        .join(before, ["budget_id", "id"], "left")
    )
    parts = children.where(not_true("tombstone"))
    sums = parts.groupBy("budget_id", F.col("parent_id").alias("id")).agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("_parts"))
    heads = parents.join(sums, ["budget_id", "id"], "left").select(
        "budget_id", "id", "parent_id", F.col("_parts").isNotNull().alias("is_parent"), *_INHERITED, "payee", "category",
        "amount", (F.coalesce("amount", F.lit(0)) - F.col("_parts")).cast("bigint").alias("difference"),
    )
    head = parents.select(
        "budget_id", F.col("id").alias("parent_id"), *[F.col(c).alias(f"_{c}") for c in [*_INHERITED, "payee"]], "_old_payee")
    follows = F.col("payee").isNull() | F.coalesce(F.col("payee") == F.col("_old_payee"), F.lit(False))
    legs = parts.join(head, ["budget_id", "parent_id"]).select(
        "budget_id", "id", "parent_id", flag("is_parent").alias("is_parent"), *[F.col(f"_{c}").alias(c) for c in _INHERITED],
        F.when(follows, F.col("_payee")).otherwise(F.col("payee")).alias("payee"), "category", "amount",
        F.lit(None).cast("bigint").alias("difference"),
    )
    return heads.unionByName(legs)


def ledger_with_families(ledger: DataFrame, families: DataFrame) -> DataFrame:
    """The ledger with updated families; parents whose parts don't add up carry an error."""
    changed = ["is_parent", *_INHERITED, "payee"]
    f = families.select("budget_id", "id", F.lit(True).alias("_in"), "difference", *[F.col(c).alias(f"_{c}") for c in changed])
    error = F.when(F.col("difference") != 0, F.concat(
        F.lit('{"type":"SplitTransactionError","version":1,"difference":'), F.col("difference").cast("string"), F.lit("}")))

    def value(c: str) -> Column:
        if c in changed:
            return F.when(flag("_in"), F.col(f"_{c}")).otherwise(F.col(c))
        return F.when(flag("_in"), error).otherwise(F.col(c)) if c == "error" else F.col(c)

    t = ledger.join(f, ["budget_id", "id"], "left")
    return t.select(*[value(c).alias(c) for c in ledger.columns])
