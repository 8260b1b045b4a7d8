"""Running totals and numbers inside groups that may hold most of all rows.

A window over a whole group puts the group into one task.  Here each group is
cut into buckets by an expression of the row's own values; the buckets' totals
give every bucket its offset, and windows only span one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(
    df: DataFrame, group: list[str], bucket: Column, order: list[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows go by ``bucket``, then by ``order``.  ``df`` must give the same rows
    each time it is read (a written table), since it is read twice.  Null group
    keys form a group.
    """
    keyed = df.withColumns({"_bucket": bucket, "_value": value.cast("long")})
    sums = keyed.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return own.join(offsets, same).select(
        *df.columns, (F.col("_offset") + F.col("_inside")).cast("long").alias(name)
    )
