"""Removing repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyspark.llm import sketch, substrings

SCHEMA = "doc_id long, text string, starts string, text_key string"


def _expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for (doc_id, *_), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        yield doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)

    def fresh(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    passage = fresh(12)
    texts = [fresh(rng.randint(0, 120)) for _ in range(60)]
    for t in texts[:20]:
        t[len(t) // 2 : len(t) // 2] = passage
    texts += [passage, passage[:-1], passage[1:] + fresh(9), texts[30], texts[30], ["so"] * 10, ["so"] * 11, ["no"] * 10]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(t), "x", "y") for i, t in enumerate(texts)]
    rows += [(None, rows[3][1], "x", "y"), (None, rows[3][1], "x", "y"), (5, rows[5][1], "x", "y"), (900, None, "x", "y"), (901, "", "x", "y"), (902, "So so", "x", "y")]
    return rows


@pytest.mark.parametrize("window", [2, 10, 11])
@pytest.mark.parametrize("cells", [1 << 4, 1 << 20])
def test_repeats_match_a_plain_count(spark, rows, monkeypatch, window, cells):
    """Also with a sketch so small that it rules nothing out."""
    monkeypatch.setattr(substrings, "cells_for", lambda items: cells)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = Counter(tuple(r) for r in substrings.remove_repeats(table, window).collect())
    assert got == Counter(_expected(rows, window))


def test_no_documents(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_grows_up_to_its_bound():
    assert sketch.cells_for(0) == 1 << 16 and sketch.cells_for(10**6) == 1 << 20 and sketch.cells_for(10**12) == sketch.MOST_CELLS
