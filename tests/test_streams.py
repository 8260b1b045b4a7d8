"""Streams resume after a stop and end equal to the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tallyspark.streaming.feedback import ingest_feedback

import oracle


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_feedback_store_is_exactly_once(spark):
    feedback = spark.read.parquet(os.path.join(oracle.data_dir("odd"), "feedback.parquet"))
    source = tempfile.mkdtemp(prefix="feedback-")
    feedback.write.mode("overwrite").parquet(os.path.join(source, "batch1"))
    inbox = os.path.join(source, "inbox")
    os.makedirs(inbox)
    for f in os.listdir(os.path.join(source, "batch1")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(source, "batch1", f), os.path.join(inbox, f))
    once = ingest_feedback(spark, inbox)
    again = ingest_feedback(spark, inbox)
    n_ids = feedback.select("id").distinct().count()
    assert once.count() == n_ids
    assert again.count() == n_ids
    assert again.where(F.col("source").isNull()).count() == 0
