"""Collocations against the reference SQL, which lists phrases of each length."""

from __future__ import annotations

import random

import duckdb

from tallyspark.llm import phrases
from tallyspark.llm.jobs import COLLOCATIONS_SQL

SCHEMA = "text string, lang string, n string, rank int, phrase string"


def _expected(table):
    con = duckdb.connect()
    con.register("documents", table.toPandas())
    rows = con.sql(COLLOCATIONS_SQL).project("lang, rank, phrase, a, l, r, n, score").fetchall()
    return sorted(rows)


def test_collocations_match_reference_sql(spark):
    rng = random.Random(4)
    vocabulary = ["New", "york", "City", "of", "ÉTÉ", "été", "new", "x"]
    rows = []
    for i in range(500):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        if i % 3 == 0:
            words += ["new", "York", "stock", "exchange"]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((text, rng.choice(["en", "fr", "und", None]), "x", 1, "y"))
    rows += [(None, "en", "x", 1, "y"), ("", None, None, None, None), (" .\n ", "de", "x", 1, "y"), ("so so " * 300, "es", "x", 1, "y")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(table).collect())
    assert len(got) > 20 and got == _expected(table)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a = 10**13 + 1
    rows = [("en", 0, "", 9 * a), ("en", 1, "one", a + 3), ("en", 1, "two", a + 5), ("en", 2, "one two", a)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, a long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert phrases.collocations(counts).first()["score"] == a * 2_000_000 // (2 * a + 8)


def test_words_too_rare_for_a_phrase_are_not_looked_up(spark):
    rows = [("en", 0, "", 100), ("en", 1, "often", 30), ("en", 1, "seldom", 29), ("en", 2, "often often", 30)]
    parts = phrases._parts(spark.createDataFrame(rows, "lang string, words int, phrase string, a long"), 30)
    assert {r["part"] for r in parts.collect()} == {"often", "often often"}
