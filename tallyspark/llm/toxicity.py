"""Toxicity scores from character n-grams with naive Bayes feature scaling.

Each n-gram found in a text counts once, with the log ratio of its share of
toxic and other texts as its value.  A logistic regression over the most telling
n-grams weighs these values, so rare but one-sided n-grams speak loudly from the
start and common ones have to earn their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import write_table

_BITS = 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0x2545F491], np.uint32)


def gram_slots(text: str | None, n: int) -> np.ndarray:
    """Hash slots of all byte n-grams of the lower-cased text, with repeats."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < n:
        return np.empty(0, np.uint32)
    h = np.zeros(len(data) - n + 1, np.uint32)
    for i in range(n):
        h ^= (data[i : len(data) - n + 1 + i] + np.uint32(i + 1)) * _FACTORS[i]
        h = (h << np.uint32(7)) | (h >> np.uint32(25))
    return (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, steps: int = 300, decay: float = 1e-4):
    """Logistic regression on binary features with values ``scale``: weights per feature and the intercept."""
    where = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    what = np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)
    value = scale[what]
    weights, bias = np.zeros(len(scale)), 0.0
    seen, seen_bias = np.full(len(scale), 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(where, value * weights[what], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        slope = np.bincount(what, value * error[where], len(scale)) / len(rows) + decay * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
        seen_bias += error.mean() ** 2
        bias -= 0.3 * error.mean() / np.sqrt(seen_bias)
    return weights, bias


def train_toxicity(labelled: DataFrame, n: int = 5, features: int = 20_000) -> tuple[np.ndarray, float]:
    """Fit on ``labelled`` (``text``, ``toxic`` 0 or 1), a table of bounded size.

    Returns one weight per hash slot and the intercept.  Without rows of both
    labels every text scores alike.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << _BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[toxic, np.unique(gram_slots(text, n))] += 1
        slots = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums[0, slots]), pa.array(sums[1, slots])], names=["slot", "clean", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int"))
    counts = rows.mapInArrow(counted, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).where("clean + toxic >= 3").toPandas()
    weight = np.zeros(1 << _BITS, np.float32)
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return weight, 0.0 if not totals else (4.0 if totals.get(1) else -4.0)
    clean, toxic = counts["clean"].to_numpy() + 1.0, counts["toxic"].to_numpy() + 1.0
    ratio = np.log(toxic / (totals[1] + 2)) - np.log(clean / (totals[0] + 2))
    best = np.argsort(-np.abs(ratio) / np.sqrt(1 / clean + 1 / toxic), kind="stable")[:features]
    slots, ratio = counts["slot"].to_numpy()[best], ratio[best]
    place = np.full(1 << _BITS, -1, np.int32)
    place[slots] = np.arange(len(slots))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(place[gram_slots(t, n)]) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[f >= 0].tobytes() for f in found], pa.binary()), batch.column(1)], names=["found", "toxic"]
            )

    sample = rows.mapInArrow(present, "found binary, toxic int").toPandas()
    fitted, bias = fit_weights([np.frombuffer(f, np.int32) for f in sample["found"]], sample["toxic"].to_numpy(float), ratio)
    weight[slots] = fitted * ratio
    return weight, float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 15_000, n: int = 5) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``score`` from 0 to 1.

    ``labels`` (``doc_id``, ``toxic``) trains the model; at most ``max_labelled``
    of them are used, picked by a hash of the id.  Null labels are ignored, an id
    with several labels counts as toxic if one says so.  Null texts count as
    empty; repeated and null ids keep a row each.
    """
    picked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = write_table(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"), "labelled_texts"
    )
    weight, bias = train_toxicity(labelled, n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(1).to_pylist():
                slots = gram_slots(text, n)
                sums.append(weight[np.unique(slots[weight[slots] != 0])].sum(dtype=float))
            z = np.clip(np.array(sums, float) + bias, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-z)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
