"""Stages of the corpus pipeline on tables with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def _docs(spark, rows):
    table = [(i, t, "en", s, len(t)) for i, t, s in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_class_whatever_its_id(spark):
    rows = [
        (None, _text("a"), "x"), (None, _text("a"), "x"), (None, _text("a") + " more", "x"),
        (None, _text("b"), "x"), (5, _text("c"), "x"), (5, _text("d"), "x"), (5, _text("d"), "x"),
        (None, _text("e"), "x"), (8, _text("e"), "x"), (7, _text("e") + " more", "x"),
    ]
    kept = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "").collect()]
    assert Counter(kept) == Counter([(None, "a"), (None, "b"), (5, "c"), (5, "d"), (7, "e")])


@pytest.mark.parametrize("ids", [[None] * 6, [3] * 6, [1, 2, 3, None, None, 3]])
def test_mix_keeps_documents_with_null_or_repeated_ids(spark, ids):
    # A single source is taken once as a whole; the last two rows are equal but for their ids.
    texts = [_text("a"), _text("b", 80), _text("c", 160), _text("d"), _text("e"), _text("e")]
    rows = [(i, t, None) for i, t in zip(ids, texts)]
    mixed = corpus_pipeline.mix(spark, _docs(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in mixed) == Counter((i, t) for i, t, _ in rows)


def test_mix_comes_in_slot_order(spark):
    """Sources alternate in the mix instead of following one another."""
    rows = [(i, _text(f"d{i}x", 64), "abc"[i % 3 if i < 90 else 0]) for i in range(300)]
    table = _docs(spark, rows).orderBy("source", "doc_id")
    mixed = [r["source"] for r in corpus_pipeline.mix(spark, table, "").collect()]
    share = mixed.count("a") / len(mixed)
    parts = [mixed[at : at + 60] for at in range(0, len(mixed) - 59, 60)]
    assert len(parts) > 2 and all(abs(p.count("a") / 60 - share) < 0.15 for p in parts)
