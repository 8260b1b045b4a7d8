"""Mixing sources to target weights with a low-discrepancy schedule.

Multiples of the golden ratio, taken modulo 1, fall evenly over the unit
interval.  Read through the cumulative weights, they say which source each
slot of the mix draws from, so every stretch of the mix keeps the weights.
The slots of a source take its blocks, equal in tokens and cut from its
shuffled documents, one after the other and then again from the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ordering import running_start
from tallyspark.session import write_table

_GOLDEN = 0.6180339887498949


def target_sizes(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, but give no source over ``most`` times its size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets, rest = [0.0] * len(sizes), float(sum(sizes))
    free = [i for i, s in enumerate(sizes) if s > 0]
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            rest -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def word_count(text) -> F.Column:
    """Number of words: runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...], most: int = 3, slots: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Schedule all ``docs`` (``doc_id``, ``text``, ``source``) into one mix.

    Sources take ``weights`` in order of their names' code points, null last,
    repeating.  Returns two tables.  ``stream``: every input row with its
    ``size`` in words, its ``source``'s ``source_size`` and ``target``, and
    ``start``, its place in the source's shuffled stream.  ``schedule``: one row
    per ``slot`` and document in it, with ``source``, ``start`` (as in
    ``stream``), ``from_word`` and ``words`` taken.

    The number of sources must fit the driver.  Texts that are null or without
    a word have size 0 and are never taken; equal rows each have their place.
    The mix has about ``slots`` slots, of at least 16 words.
    """
    spark = docs.sparkSession
    sized = write_table(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source"), word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("shuffle"),
        ),
        "mix_sizes",
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    block = max(16, sum(sizes) // slots)
    blocks = [-(-s // block) for s in sizes]
    wanted = [min(most * b, round(t * b / s)) if s else 0 for s, t, b in zip(sizes, targets, blocks)]
    table = spark.createDataFrame(
        [(i, r["source"], s, t, b, w) for i, (r, s, t, b, w) in enumerate(zip(found, sizes, targets, blocks, wanted))],
        "source_no int, source string, source_size long, target double, blocks long, slots long",
    )
    buckets = max(16, max((r["rows"] for r in found), default=0) // 50_000)
    placed = running_start(
        sized, ["source"], F.pmod("shuffle", F.lit(buckets)), [F.col("shuffle"), F.col("doc_id"), F.col("size")],
        F.col("size"), "start",
    )
    info = F.broadcast(table.withColumnRenamed("source", "_source"))  # one row per source
    stream = write_table(
        placed.join(info, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "shuffle"), "mix_stream"
    )

    total = sum(wanted)
    bounds, passed = [], 0
    for w in wanted[:-1]:
        passed += w
        bounds.append(passed / total if total else 0.0)
    point = F.pmod(F.col("id") * F.lit(_GOLDEN), F.lit(1.0))
    cut = F.array(*[F.lit(b) for b in bounds]).cast("array<double>")
    points = spark.range(total).select(
        F.col("id").alias("slot"), F.size(F.filter(cut, lambda b: b <= point)).alias("source_no")
    )
    ranked = running_start(
        points, ["source_no"], F.floor(F.col("slot") / 50_000), [F.col("slot")], F.lit(1), "rank"
    ).join(F.broadcast(table.select("source_no", "slots", "blocks")), "source_no")
    # A source that the points gave too few slots gets the rest at the end, as one it gave too many loses them.
    given = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    late = (
        table.join(given, "source_no", "left").fillna(0, "given").where("given < slots")
        .select(F.lit(total).alias("_total"), "source_no", "blocks", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
        .select((F.col("_total") + F.col("rank")).alias("slot"), "source_no", "blocks", "rank")
    )
    drawn = ranked.where("rank < slots").select("slot", "source_no", "blocks", "rank").unionByName(late).select(
        "slot", "source_no", F.pmod("rank", "blocks").alias("block")
    )

    # Block b starts at word b * source_size div blocks; a document gives a piece to each block that it touches.
    pieces = (
        stream.where("size > 0")
        .withColumn("first_block", F.expr("((start + 1) * blocks - 1) div source_size"))
        .withColumn("last_block", F.expr("((start + size) * blocks - 1) div source_size"))
        .withColumn("block", F.explode(F.sequence("first_block", "last_block")))
        .withColumn("from_word", F.expr("greatest(start, block * source_size div blocks)"))
        .withColumn("words", F.expr("least(start + size, (block + 1) * source_size div blocks) - from_word"))
        .where("words > 0")
    )
    schedule = drawn.join(
        pieces.select("source_no", "source", "block", "start", "from_word", "words"), ["source_no", "block"]
    ).select("slot", "source_no", "source", "start", (F.col("from_word") - F.col("start")).alias("from_word"), "words")
    return stream, schedule
