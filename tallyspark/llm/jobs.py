"""Corpus jobs over the stored tables, one function per job.

Each job reads ``documents``, ``pages`` or ``embeddings`` under a tables folder,
runs one operator over the whole table and returns a compact result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    id_files, line_quality, mixing, near_duplicates, nearest, packing, phrases, secrets, sharding, substrings,
    token_links, toxicity, web_archive,
)
from tallyspark.llm.tokens import tokenizer_path
from tallyspark.session import read_table

END_OF_DOCUMENT = 1
COLLOCATIONS_SQL = Path(__file__).with_name("collocations.sql").read_text()


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into id files and check them: position, length and checksum per document."""
    files = id_files.write_id_files(
        read_table(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    return id_files.read_id_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece lies and its checksum."""
    pieces = packing.pack_documents(
        read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents at source weights 5, 2 and 1: how many words of each the mix takes."""
    stream, schedule = mixing.mix_sources(read_table(spark, base, "documents"), weights=(5, 2, 1))
    taken = schedule.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    return stream.withColumn("start", F.when(F.col("size") > 0, F.col("start"))).join(
        taken, ["source_no", "start"], "left"
    ).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def byte_balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Put all documents into 24 shards of equal bytes, copies of a text together."""
    rows = sharding.shard_by_bytes(read_table(spark, base, "documents"), 24)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, base, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text counts and the line-first cleaning verdict of every document."""
    judged = line_quality.judge_documents(read_table(spark, base, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.secret_report(read_table(spark, base, "documents"))


def web_capture_index(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC files and return the merged index of their captures."""
    folder = web_archive.write_archives(read_table(spark, base, "pages"))
    return web_archive.merged_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter of ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, base, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def linked_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Align two tokenizers over all documents and count which of their ids belong together."""
    return token_links.link_tokens(
        read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of up to four words of every language."""
    return phrases.collocations(read_table(spark, base, "documents"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Remove passages of 35 words or more that stand anywhere else: what goes and a checksum of what stays."""
    left = substrings.remove_repeats(read_table(spark, base, "documents"), 35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
