"""Balanced shards for indivisible groups by Karmarkar-Karp differencing.

All rows with one text stay together, however many there are.  Differencing
needs its items in one place, so it never sees single groups of a large table:
small groups are hashed into a fixed number of bundles, and only groups heavy
enough to matter for the balance stand alone.  Their number is bounded by
their share of the bytes, so the items to difference are bounded too.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ordering import running_start
from tallyspark.session import write_table


def difference(sizes: list[int], parts: int) -> np.ndarray:
    """Part (0 to ``parts`` - 1) of each item, with nearly equal sums.

    Every item starts as a partial partition with one filled part.  The two
    partial partitions with the largest spread are combined again and again,
    the fullest part of one with the emptiest of the other.
    """
    n = len(sizes)
    if not n:
        return np.empty(0, np.int64)
    sums = {}
    for i, size in enumerate(sizes):
        sums[i] = np.zeros(parts, np.int64)
        sums[i][0] = size
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joined = np.empty((n - 1, 2), np.int64)
    orders = np.empty((n - 1, parts), np.int64)
    for k in range(n - 1):
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        joined[k], orders[k] = (a, b), order
        sums[n + k] = both[order]
        heapq.heappush(heap, (-int(both[order[0]] - both[order[-1]]), n + k))
    labels = {2 * n - 2: np.arange(parts)}
    for k in range(n - 2, -1, -1):
        own = np.empty(parts, np.int64)
        own[orders[k]] = labels.pop(n + k)
        labels[int(joined[k, 0])], labels[int(joined[k, 1])] = own, own[::-1]
    return np.array([labels[i][0] for i in range(n)])


def shard_by_bytes(docs: DataFrame, shards: int, bundles: int = 20_000) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.
    Rows with equal texts share a shard; a null text counts as an empty one.
    Repeated and null ids keep a row each.  A group larger than an even share
    makes its shard larger, since it isn't split.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = write_table(
        docs.select(
            F.col("doc_id").cast("long"), (F.octet_length(body) + 8).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("text_key"),
        ),
        "sized_texts",
    )
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(bundles))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    # At most ``bundles`` groups can hold this share of all bytes or more.
    heavy = F.col("bytes") >= total / bundles
    items = (
        groups.select(F.when(heavy, F.col("text_key")).alias("heavy_key"), F.when(~heavy, bundle).alias("bundle"), "bytes")
        .groupBy("heavy_key", "bundle").agg(F.sum("bytes").alias("bytes"))
        .orderBy(F.desc("bytes"), "heavy_key", "bundle").collect()
    )
    placed = difference([i["bytes"] for i in items], shards)
    spark = docs.sparkSession
    alone = [(i["heavy_key"], int(s)) for i, s in zip(items, placed) if i["heavy_key"] is not None]
    packed = [(i["bundle"], int(s)) for i, s in zip(items, placed) if i["heavy_key"] is None]
    # Both tables have at most ``bundles`` rows.
    alone_df = F.broadcast(spark.createDataFrame(alone, "text_key binary, own_shard int"))
    packed_df = F.broadcast(spark.createDataFrame(packed, "bundle long, bundle_shard int"))
    sharded = (
        rows.join(alone_df, "text_key", "left")
        .withColumn("bundle", F.when(F.col("own_shard").isNull(), bundle))
        .join(packed_df, "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    buckets = max(16, count // (shards * 50_000))
    return running_start(
        sharded, ["shard"], F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)),
        [F.col("doc_id"), F.col("text_crc32")], F.lit(1), "slot",
    )
