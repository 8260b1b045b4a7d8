"""Removing passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  A first pass merges a
count-min sketch of all partitions that overestimates how often each window
occurs; a second pass groups only the windows that may be repeated and counts
those exactly, so no repeated window is lost.

The sketch counts a window under its anchor, the run of half its words with the
smallest hash.  Equal windows have equal anchors, so a window never occurs more
often than its anchor, and neighbouring windows mostly share theirs, which
makes the sketch about ten times smaller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import text_key
from tallyspark.llm.sketch import cells_for, count_cells, frequent_cells, is_frequent
from tallyspark.llm.words import BLANK, mix, shingle_hashes, spans, word_hashes
from tallyspark.session import write_table

_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BATCH_WINDOWS = 1 << 18
_HOT_SHARE = 50_000


def _sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_windows(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of half a window in ``text``, and the anchor of every window."""
    half = (window + 1) // 2
    words = word_hashes(text, fold_case=False)
    if len(words) < window:
        return words[:0], words[:0]
    runs = shingle_hashes(words, half)
    return runs, _sliding(np.minimum, runs, window - half + 1)


def _anchor_places(runs: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The runs that are the anchor of any window, once per place where they stand."""
    reach = len(runs) - len(anchors)
    edge = np.zeros(reach, np.uint64)
    return runs[_sliding(np.maximum, np.concatenate((edge, anchors, edge)), reach + 1) == runs]


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """Each anchor's cell in both halves of the sketch."""
    half = np.uint64(cells // 2)
    return [mix(anchors * seed) % half + half * np.uint64(i) for i, seed in enumerate(_SEEDS)]


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows of ``window`` words start that occur anywhere else in ``docs``, the same text included.

    Returns ``doc_id``, ``text_key`` and ``starts`` (word numbers from 0) for
    each text with such windows; equal rows share one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text") >= 2 * window - 1)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = cells_for(size // 4)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch.column(1):
                runs, anchors = anchored_windows(text.as_py(), window)
                if len(anchors):
                    held += _cells(_anchor_places(runs, anchors), cells)
                    n += len(held[-1])
                if n > _BATCH_WINDOWS:
                    yield count_cells(np.concatenate(held))
                    held, n = [], 0
        if held:
            yield count_cells(np.concatenate(held))

    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_cells(texts.mapInArrow(count_anchors, "cell long, n long"), 2, cells)
    )

    def list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                runs, anchors = anchored_windows(text, window)
                if not len(anchors):
                    continue
                one, two = (is_frequent(frequent.value, c) for c in _cells(anchors, cells))
                starts = np.flatnonzero(one & two)
                if len(starts):
                    row += 1
                    # The runs at a window's start and end cover all its words.
                    key = mix(runs[starts] * _SEEDS[0] + runs[starts + len(runs) - len(anchors)])
                    # Neighbouring windows form a run, which stores one start for all of them.
                    cuts = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
                    runs_at = pa.array(np.append(cuts, len(starts)), pa.int32())
                    lists = [pa.array(starts[cuts], pa.int32()), pa.ListArray.from_arrays(runs_at, pa.array(key.view(np.int64)))]
                    text_id = hashlib.md5(text.encode("utf-8", "surrogatepass")).digest()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([doc_id.as_py()], pa.int64()), pa.array([text_id]),
                         *(pa.ListArray.from_arrays(pa.array([0, len(cuts)], pa.int32()), x) for x in lists)],
                        names=["row", "doc_id", "text_key", "first", "windows"],
                    )

    held = write_table(
        texts.mapInArrow(
            list_candidates,
            "row long, doc_id long, text_key binary, first array<int>, windows array<array<long>>",
        ),
        "window_candidates",
    )
    windows = held.select("row", F.inline(F.arrays_zip("first", "windows"))).select(
        "row", "first", F.posexplode("windows").alias("nth", "window")
    ).select("row", (F.col("first") + F.col("nth")).alias("start"), "window")
    repeated = write_table(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_windows")
    # At most 50,000 windows can each hold a 50,000th of all places; those skip the shuffle.
    places = repeated.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") > places / _HOT_SHARE
    hot = F.broadcast(repeated.where(is_hot).select("window", F.lit(True).alias("hot")))
    marked = windows.join(hot, "window", "left")
    found = marked.where("hot").select("row", "start").unionByName(
        marked.where("hot is null").join(repeated.where(~is_hot), "window", "left_semi").select("row", "start")
    )
    starts = found.groupBy("row").agg(F.collect_list("start").alias("starts"))
    return held.select("row", "doc_id", "text_key").join(starts, "row").drop("row").dropDuplicates(["doc_id", "text_key"])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word of ``docs`` (``doc_id``, ``text``) that a repeated window covers.

    Windows are judged on the input, not on what is left, so every occurrence
    goes, the first included.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space, for each row.  Null texts
    have no words; texts shorter than a window stay whole.  Rows with equal or
    null ids each keep a row.
    """
    marks = repeated_windows(docs, window).select(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"), "starts")
    rows = docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    same = (F.col("text_key") == F.col("marked_key")) & F.col("doc_id").eqNullSafe(F.col("marked_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                first, last = spans(np.frombuffer(data, np.uint8), BLANK)
                stays = np.ones(len(first), bool)
                if starts.is_valid:
                    change = np.zeros(len(first) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    stays = np.cumsum(change[:-1]) == 0
                n_words.append(len(first))
                n_removed.append(len(first) - int(stays.sum()))
                kept.append(b" ".join([data[s:e] for s, e in zip(first[stays].tolist(), last[stays].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return rows.join(marks, same, "left").select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
