"""Nearest neighbours by inner product over learned partitions.

A sample's neighbour graph is cut into parts of equal size that keep neighbours
together.  A small classifier learns which part a vector belongs to; it places
every vector of the table and sends each query to its most probable parts,
whose vectors are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import write_table


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row by inner product."""
    out = np.empty((len(x), k), np.int64)
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at : at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Part of each node: halved along main directions, then moved to where its neighbours are while room is left."""
    label, groups = np.zeros(len(x), np.int64), [np.arange(len(x))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = x[group] - x[group].mean(axis=0)
        order = group[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for i, g in enumerate(groups):
        label[g] = i
    room = int(np.ceil(len(x) / parts * 1.1))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1)
        size = np.bincount(label, minlength=parts)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), label]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[i].argmax())
            if size[to] < room:
                size[label[i]] -= 1
                size[to] += 1
                label[i] = to
    return label


def fit_router(x: np.ndarray, wanted: np.ndarray, steps: int = 300) -> np.ndarray:
    """Softmax regression from vectors (with a constant) to shares of parts."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    weights, seen = np.zeros((x1.shape[1], wanted.shape[1])), 1e-8
    for _ in range(steps):
        z = x1 @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x1.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x)
        seen = seen + slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, sample: int = 8_000, parts: int = 16, recall: float = 0.97, block: int = 8_192
) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    The parts are learned on at most ``sample`` vectors; every vector is indexed.
    As many parts are searched as the sample needs for ``recall``.  Scores are
    inner products in double precision, ties go to the smaller id.  Vectors that
    are null, zero, of another length than most or hold a null, NaN or infinite
    component take no part.  Parts and their queries are searched in blocks.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda v: v != 0)
    )
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"]
    lengths = picked.map(len)
    if picked.empty:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    width = int(lengths.mode()[0])
    x = np.stack(picked[lengths == width].to_list())
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    parts = max(1, min(parts, len(x) // 50))
    graph = neighbour_graph(x, min(k, len(x) - 1)) if len(x) > 1 else np.zeros((1, 1), np.int64)
    label = balanced_parts(unit, graph, parts)
    wanted = np.eye(parts)[label] * 0.5 + np.eye(parts)[label[graph]].mean(axis=1) * 0.5
    router = fit_router(unit, wanted)

    def route(v: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        z = (v / np.linalg.norm(v, axis=1, keepdims=True)) @ router[:-1] + router[-1]
        return np.argsort(-z, axis=1, kind="stable")

    order = route(x)
    place = np.argsort(order, axis=1)[np.arange(len(x))[:, None], order[graph, 0]]
    probes = int(np.argmax([(place < m).mean() >= recall for m in range(1, parts + 1)])) + 1

    def routed(frames):
        for f in frames:
            if len(f):
                found = route(np.stack(f["embedding"].to_list()))
                yield f.assign(parts=[p[:probes].tolist() for p in found])

    placed = write_table(
        rows.where(F.size("embedding") == width).mapInPandas(routed, "vec_id long, embedding array<double>, parts array<int>")
        .withColumn("is_query", F.coalesce(is_query, F.lit(False))),
        "routed_vectors",
    )
    spread = lambda n: F.greatest(F.lit(1), F.ceil(n / block)).cast("int")
    stored = placed.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(spread(F.count(F.lit(1))).alias("blocks"))
    asked = placed.where("is_query").select(F.explode("parts").alias("part")).groupBy("part").agg(spread(F.count(F.lit(1))).alias("turns"))
    plan = F.broadcast(stored.join(asked, "part"))  # one row per part
    slot = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    base = placed.withColumn("part", F.get("parts", F.lit(0))).join(plan, "part").select(
        "part", slot(F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "vec_id", "embedding"
    )
    queries = placed.where("is_query").withColumn("part", F.explode("parts")).join(plan, "part").select(
        F.col("part").alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), slot(F.col("turns")).alias("turn"),
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
    )

    def search(q: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(q) and len(b):
            v, ids = np.stack(b["embedding"].to_list()), b["vec_id"].to_numpy()
            for at in range(0, len(q), 256):
                asked_ids, u = q["query_id"].to_numpy()[at : at + 256], np.stack(q["query"].iloc[at : at + 256].to_list())
                near = u @ v.T
                near[asked_ids[:, None] == ids[None, :]] = -np.inf
                kth = -np.partition(-near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for i, query in enumerate(asked_ids):
                    # Equal vectors must tie exactly, so the final score is summed alike for all.
                    margin = 1e-9 * (1 + abs(kth[i])) if np.isfinite(kth[i]) else 0.0
                    c = np.flatnonzero((near[i] >= kth[i] - margin) & (near[i] > -np.inf))
                    score = (v[c] * u[i]).sum(axis=1)
                    best = np.lexsort((ids[c], -score))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[c][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["part", "block", "turn"]
    found = queries.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
