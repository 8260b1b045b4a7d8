"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import write_table


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node of its component.

    ``links`` has the columns ``a`` and ``b``.  Returns ``node`` and ``label``
    for every node with a link to another one.  Each round hangs every node's
    larger neighbours, then its smaller ones, under the smallest node it sees,
    until the links are stars; the number of rounds grows with the logarithm of
    the longest chain.  Only a checksum of the links reaches the driver.
    """
    oriented = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now, before = write_table(oriented.distinct(), "component_links"), None
    while (state := _checksum(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        # Larger neighbours of w go under m.  A node that is the smallest it sees keeps its links as they are.
        large = now.join(lowest, F.col("v") == F.col("w")).select("u", F.col("m").alias("v")).distinct()
        # Smaller neighbours of u, and u itself, go under the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).where("u <> v")
        now = write_table(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "component_links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
