"""Exact global ranks and medians without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one
task.  ``global_rank`` instead range-partitions and sorts the rows by the sort key,
numbers them inside each partition as they are written, and turns the (few)
partition counts into offsets; the result is the same 1-based row number a
global window would give, computed by many tasks, and rows are shuffled once.
The numbered rows are written once: partitioning them anew for the counts
could cut them elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import write_table


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic; ties are numbered in an arbitrary order.
    """
    parted = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id holds the partition in its upper bits and the row's place there in the lower 33.
    numbered = parted.sortWithinPartitions(*order).withColumn("_in", F.monotonically_increasing_id())
    keyed = write_table(numbered, "ranked_rows").withColumns(
        {"_pid": F.shiftright("_in", 33), "_in": F.col("_in").bitwiseAND(F.lit((1 << 33) - 1)) + 1}
    )
    counts = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return keyed.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_in")).cast("bigint")
    ).drop("_pid", "_in", "_off")


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame ``(median)``: the middle non-null value of ``col``,
    or the mean of the two middle values for an even count."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    ranked = global_rank(vals, [F.col("_v")], "_r")
    n = vals.agg(F.count(F.lit(1))).scalar()
    mids = ranked.where((F.col("_r") == F.floor((n + 1) / 2)) | (F.col("_r") == F.floor(n / 2) + 1))
    return mids.agg(F.avg("_v").alias("median"))


def floor_fraction(n: Column, frac: float) -> Column:
    """``floor(n * frac)`` in exact decimal arithmetic (0.7 * 70 is 49, not 48)."""
    return F.floor(n.cast("decimal(20,0)") * F.lit(str(frac)).cast("decimal(20,10)")).cast("bigint")
