"""Feedback streams: the feedback store and the live confidence monitor.

``ingest_feedback`` appends cleaned feedback to a Parquet table through the
file sink, whose commit log makes the append exactly-once across restarts;
repeated deliveries of an id are dropped with streaming de-duplication.
``monitor_confidence`` keeps per-day confidence histograms as event-time
windows and writes the days each micro-batch changed to a folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_ws
from tallyspark.session import path_exists
from tallyspark.functions.dates import as_instant
from tallyspark.streaming.changes import read_stream, stream_root

FEEDBACK_COLUMNS = [
    "id", "transaction_id", "user_id", "payee", "amount", "date", "original_prediction",
    "original_confidence", "source", "final_label", "reviewed_by_user", "timestamp",
]

# Confidence histogram: ten buckets of width 0.1; 1.0 falls in the last.
N_BUCKETS = 10
LOW_CONFIDENCE = 0.3


def clean_feedback(df: DataFrame) -> DataFrame:
    """Trimmed labels (empty is null) and the default source."""
    return df.select(
        *[
            F.nullif(trim_ws(F.col("final_label")), F.lit("")).alias(c) if c == "final_label"
            else F.coalesce(F.col("source"), F.lit("layer1")).alias(c) if c == "source"
            else as_instant(df, c).alias(c) if c == "timestamp"
            else F.col(c)
            for c in FEEDBACK_COLUMNS
        ]
    )


def ingest_feedback(spark: SparkSession, source: str) -> DataFrame:
    """Append arriving feedback to the feedback store; returns the store."""
    root = stream_root(spark, "feedback_store", source)
    stream = clean_feedback(read_stream(spark, source)).dropDuplicates(["id"])
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/table")


def confidence_stats(df: DataFrame, keys: list) -> DataFrame:
    """Rows, mean confidence, low-confidence count and the histogram."""
    c = F.col("original_confidence")
    bucket = F.least(F.floor(c * N_BUCKETS), F.lit(N_BUCKETS - 1))
    in_range = c.between(0.0, 1.0)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(c).alias("mean_confidence"),
        F.count_if(c < LOW_CONFIDENCE).alias("low_confidence"),
        *[F.count_if(in_range & (bucket == i)).alias(f"_b{i}") for i in range(N_BUCKETS)],
    )


def monitor_confidence(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC day: rows, mean confidence, low-confidence rows and buckets."""
    root = stream_root(spark, "confidence_monitor", source)
    updates = f"{root}/updates"
    raw = read_stream(spark, source)
    stream = raw.withColumn("timestamp", as_instant(raw, "timestamp")).where(F.col("timestamp").isNotNull())
    daily = confidence_stats(stream, [F.window("timestamp", "1 day").alias("w")])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates}/b={batch_id}")

    query = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out_cols = ["day", "rows", "mean_confidence", "low_confidence", "buckets"]
    if not path_exists(spark, updates):
        return spark.createDataFrame([], "day date, rows bigint, mean_confidence double, low_confidence bigint, buckets array<bigint>")
    seen = spark.read.parquet(updates)
    latest = seen.groupBy("w").agg(F.max_by(F.struct(*[c for c in seen.columns if c not in ("w", "b")]), "batch").alias("s"))
    return latest.select(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"), F.col("s.rows").alias("rows"),
        F.col("s.mean_confidence").alias("mean_confidence"), F.col("s.low_confidence").alias("low_confidence"),
        F.array(*[F.col(f"s._b{i}") for i in range(N_BUCKETS)]).alias("buckets"),
    ).select(*out_cols)
