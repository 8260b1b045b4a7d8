"""Near-duplicate documents by Order MinHash, checked by banded alignment.

A document's k-word runs, each labelled with which of its occurrences it is,
are hashed several times.  Each time the few smallest are kept in the order in
which they stand in the text; that short ordered list is one sketch.  Equal
sketches are likely only for texts that an edit of a few words turns into one
another, which texts that merely quote the same passage are not.

Candidates come from equal sketches in two steps.  First every text meets one leader
per sketch value, which links most families of copies with one pair per text.
Where a sketch value still holds several families, its texts are compared in blocks
of bounded size, first inside each block, then across blocks.  A block counts the
runs that its texts share all at once and aligns only pairs that share enough, so
no link is lost and only links leave the task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import text_key
from tallyspark.llm.components import components
from tallyspark.llm.words import mix, occurrence_labelled, shingle_hashes, word_hashes
from tallyspark.session import write_table

_BLOCK = 1 << 15
# Most texts, and runs of all texts together, that one block is meant to hold.
_BLOCK_TEXTS = 1024
_BLOCK_RUNS = 1 << 18
_COLUMNS = 4096


def order_sketches(runs: np.ndarray, seeds: np.ndarray, kept: int) -> np.ndarray:
    """One ordered-minimum sketch per odd 64-bit seed of distinct run hashes in text order."""
    kept = min(kept, len(runs))
    out = np.empty(len(seeds), np.uint64)
    step = max(1, _BLOCK // len(runs))
    for at in range(0, len(seeds), step):
        value = runs[None, :] * seeds[at : at + step, None]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        lowest = np.argpartition(value, kept - 1, axis=1)[:, :kept]
        lowest.sort(axis=1)
        code = np.zeros(len(lowest), np.uint64)
        for i in range(kept):
            code = mix(code * np.uint64(0x100000001B3) + runs[lowest[:, i]])
        out[at : at + step] = code
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of runs that an alignment matches: matches / (all runs of both - matches).

    ``a`` and ``b`` hold distinct run hashes in text order.  Texts as similar as
    ``least`` can't be shifted against each other by more than a bounded number
    of runs, so only matches inside that band count.
    """
    n, m = len(a), len(b)
    order = np.argsort(b)
    spot = np.minimum(np.searchsorted(b, a, sorter=order), m - 1)
    place = order[spot]
    at = np.flatnonzero(b[place] == a)
    place = place[at]
    band = (n + m) * (1 - least) / (1 + least) + 1
    place = place[np.abs(place - at) <= band]
    if len(place) and np.all(place[1:] > place[:-1]):
        matches = len(place)
    else:
        tails: list[int] = []
        for p in place.tolist():
            i = bisect_left(tails, p)
            if i == len(tails):
                tails.append(p)
            else:
                tails[i] = p
        matches = len(tails)
    return matches / (n + m - matches)


def _same_size(least: float) -> Column:
    """Texts whose numbers of runs differ more can't be this similar."""
    return F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least


def near_duplicate_classes(
    docs: DataFrame, run_words: int = 5, similarity: float = 0.8, sketches: int = 32, probes: int = 16, kept: int = 3
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, for each row of ``docs``.

    ``class_size`` counts the rows of the class.  ``text_key`` (shared by equal texts) and
    ``class_key`` tell texts and classes apart where ids are null or repeated.

    Classes are the connected components of the links between texts at least
    ``similarity`` alike in runs of ``run_words`` words; equal texts always
    share a class.  Null texts count as empty; texts without a word match only
    equal texts.  Shorter texts are one run.  Each text has ``sketches`` sketches
    and is looked up by the first ``probes`` of them.  Repeated ids keep a row each; a
    class with null ids only has a null ``class_id``.
    """
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, codes = [], [], []
            for text in batch.column(1).to_pylist():
                runs = occurrence_labelled(shingle_hashes(word_hashes(text), run_words))
                keys.append(hashlib.md5((text or "").encode("utf-8", "surrogatepass")).digest())
                counts.append(len(runs))
                codes.append(order_sketches(runs, seeds, kept).view(np.int64) if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(counts, pa.int32()), pa.array(codes, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n", "codes"],
            )

    rows = write_table(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            sketch, "doc_id long, text_key binary, n int, codes array<long>"
        ),
        "order_sketches",
    )
    texts = rows.where("n > 0").groupBy("text_key", "n").agg(F.first("codes").alias("codes"))
    spots = texts.select("text_key", "n", F.posexplode(F.slice("codes", 1, probes)).alias("no", "code")).withColumn(
        "bucket", F.xxhash64("no", "code")
    ).drop("no", "code")
    leaders = spots.groupBy("bucket").agg(
        F.min(F.struct("text_key", "n")).alias("leader"), F.count(F.lit(1)).alias("texts")
    ).where("texts > 1")
    shared = write_table(spots.join(leaders, "bucket"), "shared_sketches")

    runs = write_table(_runs_of(docs, shared.select("text_key").distinct(), run_words), "aligned_runs")
    led = shared.select(
        F.col("leader.text_key").alias("a"), F.col("leader.n").alias("n_a"), F.col("text_key").alias("b"), F.col("n").alias("n_b")
    ).where(F.col("a") != F.col("b")).where(_same_size(similarity)).select("a", "b").distinct()
    links = write_table(_aligned(led, runs, similarity), "leader_links")
    families = write_table(components(links), "families")

    for across in (False, True):
        split = _split_buckets(shared, families).where("blocks > 1" if across else "texts > 2")
        found = write_table(_linked_in_blocks(split, runs, similarity, across), "block_links")
        if found.limit(1).count():
            grown = families.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(found)
            families = write_table(components(grown), "families")

    labelled = write_table(
        rows.select("doc_id", "text_key").join(families, F.col("text_key") == F.col("node"), "left").select(
            "doc_id", "text_key", F.coalesce("label", "text_key").alias("class_key")
        ),
        "class_members",
    )
    first = labelled.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return labelled.join(first, "class_key").select("doc_id", "class_id", "class_size", "text_key", "class_key")


def _split_buckets(shared: DataFrame, families: DataFrame) -> DataFrame:
    """The texts of all sketch values that still hold several families, each dealt to a block of bounded size."""
    member = shared.join(families, F.col("text_key") == F.col("node"), "left").select(
        "bucket", "text_key", "n", F.coalesce("label", "text_key").alias("family")
    )
    split = member.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("texts"),
        F.greatest(F.ceil(F.count(F.lit(1)) / _BLOCK_TEXTS), F.ceil(F.sum("n") / _BLOCK_RUNS)).alias("blocks"),
        F.min("family").alias("least"), F.max("family").alias("most"),
    ).where("least <> most").drop("least", "most")
    return member.join(split, "bucket").withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")))


def linked_texts(
    families: list[bytes], runs: list[np.ndarray], left: np.ndarray, right: np.ndarray, least: float
) -> list[tuple[int, int]]:
    """Links that join the families of ``left`` texts to those of ``right`` ones, by their places in ``runs``.

    How many runs two texts share bounds how many an alignment can match, so
    only pairs that share enough are aligned, the most alike first, and only
    while their families are still apart.
    """
    sizes = np.array([len(r) for r in runs])
    _, column, uses = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(runs)), sizes)
    common = uses > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(common.sum()), _COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((len(runs), _COLUMNS), np.float32)
        holds[owner[lo:hi], column[lo:hi] - first] = 1
        shared += holds[left] @ holds[right].T
    alike = shared / (sizes[left][:, None] + sizes[right][None, :] - shared.astype(np.float64))
    names = {f: i for i, f in enumerate(dict.fromkeys(families))}
    parent = list(range(len(names)))
    family = np.array([names[f] for f in families])
    rows, cols = np.nonzero((alike >= least) & (family[left][:, None] != family[right][None, :]))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for k in np.argsort(-alike[rows, cols], kind="stable"):
        a, b = int(left[rows[k]]), int(right[cols[k]])
        x, y = root(family[a]), root(family[b])
        if x != y and aligned_similarity(runs[a], runs[b], least) >= least:
            parent[x] = y
            links.append((a, b))
    return links


def _linked_in_blocks(split: DataFrame, runs: DataFrame, least: float, across: bool) -> DataFrame:
    """Links between families inside each block, or ``across`` every two blocks, of the same sketch value."""

    def link(cell: pa.Table) -> pa.Table:
        keys, block = cell["text_key"].to_pylist(), cell["block"].to_numpy()
        held = [np.frombuffer(r, np.uint64) for r in cell["runs"].to_pylist()]
        own = block == block[0]
        left, right = np.flatnonzero(own), np.flatnonzero(~own if across else own)
        links = linked_texts(cell["family"].to_pylist(), held, left, right, least) if len(right) else []
        return pa.table(
            {"a": pa.array([keys[a] for a, _ in links], pa.binary()), "b": pa.array([keys[b] for _, b in links], pa.binary())}
        )

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if across else F.col("block")
    cells = split.withColumn("other", other).withColumn("one", F.least("block", "other")).withColumn(
        "two", F.greatest("block", "other")
    )
    if across:
        cells = cells.where("one <> two")
    return (
        cells.join(runs, "text_key").select("bucket", "one", "two", "block", "text_key", "family", "runs")
        .groupBy("bucket", "one", "two").applyInArrow(link, "a binary, b binary")
    )


def _runs_of(docs: DataFrame, keys: DataFrame, run_words: int) -> DataFrame:
    """``text_key`` and the labelled run hashes of each text named in ``keys``, once per text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [occurrence_labelled(shingle_hashes(word_hashes(t), run_words)).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.binary())], names=["text_key", "runs"])

    wanted = docs.select(text_key(F.col("text")).alias("text_key"), "text").join(keys, "text_key", "left_semi")
    return wanted.groupBy("text_key").agg(F.first("text").alias("text")).mapInArrow(hashed, "text_key binary, runs binary")


def _aligned(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose alignment is at least ``least`` similar."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            passed = [
                aligned_similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), least) >= least
                for x, y in zip(left, right)
            ]
            yield batch.select([0, 1]).filter(pa.array(passed, pa.bool_()))

    a, b = (runs.select(F.col("text_key").alias(s), F.col("runs").alias(f"runs_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "runs_a", "runs_b").mapInArrow(align, "a binary, b binary")
