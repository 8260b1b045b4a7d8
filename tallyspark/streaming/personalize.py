"""Per-user personalization as a stateful stream.

Each user's labelled history is the initial state of a keyed stateful
processor.  Arriving rows of a user are predicted in event order by a
nearest-neighbour vote over that history, and every prediction is appended
to the history, so later rows see earlier predictions.  The state lives in
Spark's state store keyed by user, so users are spread over tasks and the
history survives restarts through the checkpoint.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallyspark.operators.models import with_payee_key
from tallyspark.streaming.changes import read_stream, stream_root

NEIGHBOURS = 5
OUTPUT_SCHEMA = "id long, user_id string, predicted string, confidence double, history_rows long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _grams(key: str) -> Counter:
    s = (key or "").replace(" ", "")
    return Counter(s[i:i + 3] for i in range(max(len(s) - 2, 0))) or Counter([s]) if s else Counter()


def _cosine(a: Counter, b: Counter) -> float:
    if not a or not b:
        return 0.0
    dot = sum(v * b.get(k, 0) for k, v in a.items())
    return dot / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))


def vote(key: str, history: list[tuple[str, str]], k: int = NEIGHBOURS) -> tuple[str | None, float | None]:
    """Majority label of the k most similar history rows (ties to the best
    ranked); confidence is the top similarity."""
    q = _grams(key)
    scored = [(_cosine(q, _grams(p)), label) for p, label in history]
    scored = [s for s in scored if s[0] > 0]
    if not scored:
        return None, None
    scored.sort(key=lambda s: s[1], reverse=True)
    scored.sort(key=lambda s: -round(s[0], 6))
    top = scored[:k]
    counts = Counter(label for _, label in top)
    best_rank = {}
    for i, (_, label) in enumerate(top):
        best_rank.setdefault(label, i)
    winner = max(counts, key=lambda label: (counts[label], -best_rank[label]))
    return winner, min(top[0][0], 1.0)


class PersonalHistory(StatefulProcessor):
    """Keyed by user: the labelled history plus the user's own predictions."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getListState("history", "payee_key string, label string")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = [(p, lab) for p, lab in zip(initialState["payee_key"], initialState["label"])]
        if rows:
            self.history.appendList(rows)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["timestamp", "id"], na_position="first")
        history = list(self.history.get()) if self.history.exists() else []
        out, added = [], []
        for rid, key_text in zip(batch["id"], batch["payee_key"]):
            predicted, confidence = vote(key_text, history)
            out.append((int(rid), key[0], predicted, confidence, len(history)))
            if predicted is not None:
                history.append((key_text, predicted))
                added.append((key_text, predicted))
        if added:
            self.history.appendList(added)
        yield pd.DataFrame(out, columns=["id", "user_id", "predicted", "confidence", "history_rows"])

    def close(self) -> None:
        pass


def personalize(spark: SparkSession, source: str, history: DataFrame) -> DataFrame:
    """Predict arriving feedback rows per user; returns every prediction made.

    ``history`` has ``(user_id, payee_key, label)``.  Keyed state needs the
    RocksDB state store; it is selected when no provider is configured.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = stream_root(spark, "personalized", source)
    rows = with_payee_key(read_stream(spark, source).where(F.col("user_id").isNotNull())).select(
        "id", "user_id", "payee_key", "timestamp"
    )
    predictions = rows.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=PersonalHistory(),
        outputStructType=OUTPUT_SCHEMA,
        outputMode="Append",
        timeMode="None",
        initialState=history.groupBy("user_id"),
    )
    query = (
        predictions.writeStream.format("parquet").option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{root}/table")
