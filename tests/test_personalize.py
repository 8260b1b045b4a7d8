"""Personalization stream: later rows see earlier predictions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tallyspark.streaming.personalize import personalize, vote


def test_vote_ties_go_to_the_best_neighbour():
    history = [("CAFE LUNA", "Dining Out"), ("CAFE LUNA", "Groceries"), ("LUNA BOOKS", "Reading")]
    label, confidence = vote("CAFE LUNA", history)
    assert label == "Groceries" and confidence == 1.0
    assert vote("QQQQ", history) == (None, None)


def test_predictions_join_the_history(spark):
    folder = tempfile.mkdtemp(prefix="personal-")
    # Made-up feedback rows arriving for one user, in event order.
    rows = [
        (1, "u1", "CAFE LUNA NORTH", dt.datetime(2024, 1, 1, 9)),
        (2, "u1", "LUNA NORTH", dt.datetime(2024, 1, 1, 10)),
        (3, "u2", "NOTHING ALIKE", dt.datetime(2024, 1, 1, 11)),
    ]
    spark.createDataFrame(rows, "id long, user_id string, payee string, timestamp timestamp").write.parquet(
        os.path.join(folder, "feedback")
    )
    history = spark.createDataFrame([("u1", "CAFE LUNA", "Dining Out")], "user_id string, payee_key string, label string")
    out = {r["id"]: (r["predicted"], r["history_rows"]) for r in personalize(spark, os.path.join(folder, "feedback"), history).collect()}
    assert out[1] == ("Dining Out", 1)
    assert out[2] == ("Dining Out", 2)
    assert out[3] == (None, 0)
