"""Mining phrases whose words occur together more often than apart.

Only the longest windows are counted: every word leads one window of up to four
words, padded where its piece of text ends.  A rollup over the window's columns
then sums ever shorter prefixes, which gives the count of every phrase without
listing phrases of each length.

A phrase can't be more frequent than any two neighbouring words in it.  A
sketch of all neighbouring pairs is merged first, and windows are also padded
from the first pair on that is too rare for a phrase.  No frequent phrase loses
an occurrence that way, and most windows shrink to their first word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.sketch import cells_for, count_cells, frequent_cells, is_frequent
from tallyspark.llm.words import mix, span_hashes, spans
from tallyspark.session import write_table

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True
_CHUNK_CHARS = 1 << 22
_SALTS = 16


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts, about four million characters at a time, letters A to Z in lower case."""
    for batch in batches:
        held: dict[str, list[str]] = {}
        size = 0
        for lang, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang.as_py(), []).append(text)
            size += len(text)
            if size > _CHUNK_CHARS:
                yield from ((k, "\n".join(v).encode().lower()) for k, v in held.items())
                held, size = {}, 0
        yield from ((k, "\n".join(v).encode().lower()) for k, v in held.items())


def _words(lang: str, data: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of words, whether the next word follows in the same piece, and that pair's cell."""
    starts, ends = spans(data, _APART)
    hashes = span_hashes(data, starts, ends)
    breaks = np.cumsum(_BREAK[data], dtype=np.int64)
    follows = breaks[starts[1:]] == breaks[ends[:-1] - 1]
    seed = np.uint64(zlib.crc32(lang.encode()))
    pair = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + mix(hashes[1:] + seed)) & np.uint64(cells - 1)
    return starts, ends, hashes, follows, pair


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each distinct row of the columns (codes from 0), and how many rows equal it."""
    code = columns[0]
    for column in columns[1:]:
        code = np.unique(code * (int(column.max()) + 1) + column, return_inverse=True)[1]
    return np.unique(code, return_index=True, return_counts=True)[1:]


def _windows(lang: str, text: bytes, longest: int, cells: int, frequent: np.ndarray) -> pa.RecordBatch | None:
    data = np.frombuffer(text, np.uint8)
    starts, ends, hashes, follows, pair = _words(lang, data, cells)
    if not len(starts):
        return None
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    names = pa.array([text[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
    inside = np.concatenate((follows & is_frequent(frequent, pair), np.zeros(longest, bool)))
    columns, reach = [word + 1], np.ones(len(word), bool)
    for k in range(1, longest):
        reach = reach & inside[k - 1 : k - 1 + len(word)]
        later = np.zeros(len(word), word.dtype)
        later[:-k] = word[k:] + 1
        columns.append(np.where(reach, later, 0))
    at, n = _distinct(*columns)
    taken = [names.take(pa.array(c[at] - 1, mask=c[at] == 0)) for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(at), pa.string()), *taken, pa.array(n.astype(np.int64))],
        names=["lang", *(f"w{k + 1}" for k in range(longest)), "n"],
    )


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs in each language.

    Returns ``lang``, ``words``, ``phrase`` and ``a``: all single words, all
    phrases of more words that occur ``least`` times or more, and one row per
    language with 0 words and the count of all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = cells_for(size // least)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            *_, follows, pair = _words(lang, np.frombuffer(text, np.uint8), cells)
            yield count_cells(pair[follows])

    frequent = texts.sparkSession.sparkContext.broadcast(
        frequent_cells(texts.mapInArrow(count_pairs, "cell long, n long"), least, cells)
    )

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            if (found := _windows(lang, text, longest, cells, frequent.value)) is not None:
                yield found

    leads = [f"w{k + 1}" for k in range(longest)]
    schema = ", ".join(["lang string", *(f"{w} string" for w in leads), "n long"])
    windows = texts.mapInArrow(list_windows, schema).groupBy("lang", *leads).agg(F.sum("n").alias("n"))
    windows = write_table(windows, "phrase_windows")
    sums = windows.rollup("lang", *leads).agg(F.sum("n").alias("a"), F.grouping_id().alias("left_out"))
    # A rollup level that keeps k words leaves out the last ones, whose bits are set.
    words = longest - F.length(F.regexp_replace(F.bin("left_out"), "0", ""))
    last = F.element_at(F.array(F.lit(""), *leads), (F.col("words") + 1).cast("int"))
    return write_table(
        sums.withColumn("words", words).where("words >= 0").where(last.isNotNull())
        .where((F.col("words") < 2) | (F.col("a") >= least))
        .select("lang", "words", F.concat_ws(" ", *leads).alias("phrase"), "a"),
        "phrase_counts",
    )


def _salt(part: str, phrase: str) -> Column:
    """Frequent single words are part of very many phrases, so their lookups are spread."""
    return F.when(F.instr(part, " ") == 0, F.pmod(F.xxhash64(phrase), F.lit(_SALTS))).otherwise(0).cast("int")


def _parts(counts: DataFrame, least: int) -> DataFrame:
    """What the parts of phrases are looked up in: ``lang``, ``part``, ``salt`` and ``times``.

    A part occurs at least as often as its phrase, so rarer words, which are
    nearly all words, are neither copied to all salts nor shuffled.
    """
    return counts.where((F.col("words") > 0) & (F.col("a") >= least)).select(
        "lang", F.col("phrase").alias("part"), F.col("a").alias("times"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, _SALTS - 1).otherwise(0))).alias("salt"),
    )


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, cover: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  Letters A
    to Z count in lower case; phrases don't cross punctuation or line ends.  A
    phrase with count ``a`` that is cut into parts with counts ``l`` and ``r``
    scores 2,000,000 a / (l + r), rounded down; its weakest cut counts (ties: the
    first).  Phrases inside a longer one that has at least ``cover`` percent of
    their occurrences are dropped.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties go
    by larger ``a``, then by phrase.
    """
    counts = phrase_counts(docs, longest, least)
    phrases = counts.where("words > 1")
    known = _parts(counts, least)

    def looked_up(rows: DataFrame, part: str, name: str) -> DataFrame:
        salted = rows.withColumn("salt", _salt(part, "phrase")).withColumnRenamed(part, "part")
        return salted.join(known, ["lang", "part", "salt"]).withColumnRenamed("times", name).drop("part", "salt")

    words = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut",
        F.concat_ws(" ", F.slice(words, 1, F.col("cut"))).alias("head"),
        F.concat_ws(" ", F.slice(words, F.col("cut") + 1, F.col("words"))).alias("tail"),
    )
    scored = (
        looked_up(looked_up(cuts, "head", "l"), "tail", "r")
        .withColumn("score", F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    )
    covered = inner.groupBy("lang", F.concat_ws(" ", F.slice(words, F.col("start"), F.col("size"))).alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a"))
    ).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
