"""Linked tokens of two tokenizers against plain loops over whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import token_links
from tallyspark.llm.tokens import tokenizer_path

FILES = [tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")]
TEXTS = [
    "Unbelievable tokenization, isn't it?", "unbelievable  tokens \n  and\n\nlines\r\n \ttabs ", "naïve 東京タワー İstanbul 🙂🙂",
    "<|endoftext|> </s> <0x0A>", "a▁b", "", None, " ", "  ", "\n", "x" * 3000, "  　 wide", "word " * 400,
    "Unbelievable tokenization, isn't it?", "q8Zr+/0tYw==" * 20,
]


def _plain(texts):
    """Groups by walking both token rows side by side over the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    byte_of, rows = token_links._byte_of(), []
    for text in texts:
        a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            rows.append(None)
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        rows.append((len(a), len(b), groups))
    return rows


def _expected(texts):
    rows = _plain(texts)
    links = [[(x, y) for a, b in r[2] for x in a for y in b] if r else [] for r in rows]
    count = Counter(pair for row in links for pair in set(row))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for r, row in zip(rows, links):
        if r is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in r[2])
        yield (r[0], r[1], len(r[2]), len(row), sum(count[p] == most[p[0]] for p in row), sum(count[p] for p in row),
               hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("links_in_block", [1, 1 << 21])
def test_links_match_plain_loops(spark, monkeypatch, links_in_block):
    monkeypatch.setattr(token_links, "_BLOCK_LINKS", links_in_block)
    rows = [(i if i % 5 else None, t, "x", i) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block int").repartition(3)
    got = Counter(tuple(r) for r in token_links.link_tokens(table, *FILES).collect())
    assert got == Counter((i, *e) for (i, *_), e in zip(rows, _expected(TEXTS)))
    assert token_links.link_tokens(table.limit(0), *FILES).count() == 0


def test_pieces_cut_at_marks_match_whole_texts():
    texts = ["One, two.\nThree\nfour.", "É.\nÉté,", "İ.\nI.", "a,\n\nb.\n", "It's.\n's 't.", "x.\ty,\r\nz", "a.b,c .\n d", "²., 7.\nA"]
    assert token_links.cut_pieces(texts[0]) == [" One", ",", " two", ".\n", "Three", "\n", "four", "."]
    found = token_links.PairAligner(*FILES).pieces_of(texts)
    for (n_a, n_b, groups), pieces in zip(_plain(texts), found):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (sum(p[0] for p in pieces), sum(p[1] for p in pieces), ";".join(p[2] for p in pieces)) == (n_a, n_b, text)


def test_long_pieces_are_not_kept_in_memory():
    aligner = token_links.PairAligner(*FILES)
    assert aligner.pieces_of(["short " + "x" * 3000, "y" * 3000])[1] is not None
    assert " short" in aligner._cache and max(map(len, aligner._cache)) < 100


def test_pointers_reach_the_end_of_long_chains():
    # Tokens of two bytes, shifted by one: everything overlaps up to the last byte.
    a, b = np.arange(2, 2001, 2), np.array([*range(1, 2000, 2), 2000])
    a_last, b_last = token_links.group_ends(a, b)
    assert set(a_last) == set(b_last) == {2000}
    a_last, b_last = token_links.group_ends(np.array([2, 5, 6, 9]), np.array([1, 2, 4, 6, 9]))
    assert a_last.tolist() == [2, 6, 6, 9] and b_last.tolist() == [2, 2, 6, 6, 9]
