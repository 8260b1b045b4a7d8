"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, as a table with the
columns of ``documents``; ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import line_quality, mixing, near_duplicates, packing, secrets
from tallyspark.llm.columns import text_key
from tallyspark.llm.jobs import END_OF_DOCUMENT
from tallyspark.llm.tokens import tokenizer_path
from tallyspark.session import read_table, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the bad lines of the others."""
    judged = line_quality.judge_documents(docs.select(*COLUMNS)).where("kept")
    return judged.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _row_key(doc_id: str, key: Column) -> Column:
    """One value for id and text together; a null id is an id of its own."""
    return F.concat(key, F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit("")).cast("binary"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: one with the smallest id, or without an id if none has any."""
    first = (
        near_duplicates.near_duplicate_classes(docs).where("doc_id <=> class_id")
        .groupBy("class_key", "class_id").agg(F.min("text_key").alias("text_key"))
        .select(_row_key("class_id", F.col("text_key")).alias("row_key"))
    )
    rows = docs.select(*COLUMNS, _row_key("doc_id", text_key(F.col("text"))).alias("row_key")).dropDuplicates(["row_key"])
    return rows.join(first, "row_key").select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in all texts by a mark."""
    clean = secrets.redact_secrets(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document comes as often as the mix takes its words, rounded: a row per pass,
    in the order of the schedule's slots, which packing keeps.  Ids may be null or
    repeated, so a hash of the whole row stands in for them; equal rows are one
    document, whose passes add up.  Texts without a word are never taken.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64(*COLUMNS, F.col("source").isNull()).alias("row_key"))
    stream, schedule = mixing.mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "text", "source"), weights=(5, 2, 1))
    taken = schedule.groupBy("source_no", "start").agg(F.sum("words").alias("taken"), F.collect_set("slot").alias("at_slots"))
    passes = (
        stream.where("size > 0").join(taken, ["source_no", "start"])
        .groupBy(F.col("doc_id").alias("row_key")).agg(
            F.round(F.sum("taken") / F.first("size")).cast("int").alias("passes"),
            F.array_sort(F.flatten(F.collect_list("at_slots"))).alias("at_slots"),
        )
        .where("passes > 0")
    )
    rows = keyed.dropDuplicates(["row_key"]).join(passes, "row_key").withColumn(
        "_pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))
    )
    # The passes are spread over the slots that take from the document.
    slot = F.get("at_slots", F.floor(F.col("_pass") * F.size("at_slots") / F.col("passes")).cast("int"))
    return rows.withColumn("_slot", slot).repartitionByRange("_slot").sortWithinPartitions("_slot").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
