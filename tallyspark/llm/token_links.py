"""Aligning the tokens of two tokenizers over the same text.

Both token rows cover the same bytes.  Tokens that overlap, directly or through
others, form a group; groups end where a token of both rows ends.  To find them
every token points to the token farthest right that it overlaps, and pointers
are followed in doubling jumps until all rest on the last token of their group.

Neither tokenizer joins a visible character with a space after it, nor a letter
with a full stop, comma or line feed after it, so texts are cut there and each
distinct piece is aligned once per worker.
"""

from __future__ import annotations

import array
import gc
import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import write_table

# From a space to the next space that follows a visible character.
_PIECE = re.compile(r" (?:[^ ]+|(?<=\s) )*")
# A mark that ends a word, or a single line feed between words.  Latin letters only, without the dotted capital I.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
_MARK = re.compile(rf"(?<={_LETTER})([.,]?\n(?={_LETTER})|[.,]\Z)")
_CACHE_PIECES = 600_000
_LONGEST_CACHED = 64
_BLOCK_LINKS = 1 << 21


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The end of the group of every token, for two rows of tokens given by their ascending end offsets.

    Both rows start at offset 0, have no empty token and end at the same offset.
    """
    n = len(a_ends)
    ends = np.concatenate((a_ends, b_ends))
    # The farthest token that a token overlaps holds its last byte in the other row, unless both end there.
    over_b = np.searchsorted(b_ends, a_ends)
    over_a = np.searchsorted(a_ends, b_ends)
    jump = np.concatenate((over_b + n, over_a))
    jump = np.where(ends[jump] > ends, jump, np.arange(len(ends)))
    while not np.array_equal(further := jump[jump], jump):
        jump = further
    last = ends[jump]
    return last[:n], last[n:]


# Alignment of one piece: the number of a tokens and of b tokens, its groups as text, and 64-bit
# integers in turn: an id pair linked in it and how often.  Plain values keep a full cache small.
Piece = tuple[int, int, str, bytes]


def cut_pieces(text: str) -> list[str]:
    """Cut a text, with a space put in front, where no token of either kind can lie across."""
    pieces = []
    for p in _PIECE.findall(" " + text):
        if p[-1] in ".," or "\n" in p:
            pieces += [part for part in _MARK.split(p) if part]
        else:
            pieces.append(p)
    return pieces


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves, the other bytes are numbered from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PairAligner:
    """Aligns texts between a byte-level tokenizer (a) and a sentencepiece model (b)."""

    _shared: dict[tuple[str, str], "PairAligner"] = {}

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte_of = _byte_of()
        size = self._a.get_vocab_size()
        self._a_bytes = [bytes(byte_of.get(c, 0) for c in self._a.id_to_token(i) or "") for i in range(size)]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        ]
        self._a_sizes, self._b_sizes = (np.array([*map(len, t)], np.int64) for t in (self._a_bytes, self._b_bytes))
        self._space = [self._b.piece_to_id("▁")]
        self._lead = len(self._b.encode("\n"))
        self._cache: dict[str, Piece | None] = {}

    @classmethod
    def shared(cls, byte_level: str, pieces: str) -> "PairAligner":
        """The aligner of this Python worker, whose cache outlives one task."""
        key = (byte_level, pieces)
        if key not in cls._shared:
            cls._shared[key] = cls(*key)
        return cls._shared[key]

    def _align(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> Iterator[Piece | None]:
        """Align pieces in one go, as a single long text; None for those that either row of tokens doesn't spell."""
        spelled = [t.encode("utf-8", "surrogatepass") for t in texts]
        right = [
            b"".join([self._a_bytes[i] for i in x]) == t and b"".join([self._b_bytes[i] for i in y]) == t
            for t, x, y in zip(spelled, a, b)
        ]
        flat_a = [i for x, ok in zip(a, right) if ok for i in x]
        flat_b = [i for y, ok in zip(b, right) if ok for i in y]
        a_last, b_last = group_ends(np.cumsum(self._a_sizes[flat_a]), np.cumsum(self._b_sizes[flat_b]))
        ends = np.unique(a_last)
        cuts = zip(np.searchsorted(a_last, ends, "right").tolist(), np.searchsorted(b_last, ends, "right").tolist())
        a0 = b0 = 0
        for x, y, ok in zip(a, b, right):
            if not ok:
                yield None
                continue
            groups, linked, to = [], [], a0 + len(x)
            while a0 < to:
                a1, b1 = next(cuts)
                if a1 - a0 == 1 == b1 - b0:
                    i, j = flat_a[a0], flat_b[b0]
                    groups.append(f"{i}|{j}")
                    linked += (i << 32 | j, 1)
                else:
                    ids_a, ids_b = flat_a[a0:a1], flat_b[b0:b1]
                    groups.append(f"{','.join(map(str, ids_a))}|{','.join(map(str, ids_b))}")
                    if len(ids_a) * len(ids_b) < 64:
                        linked += [v for i in ids_a for j in ids_b for v in (i << 32 | j, 1)]
                    else:
                        # Equal links of a long group are counted, not listed.
                        often = Counter(ids_b).items()
                        linked += [v for i, n in Counter(ids_a).items() for j, m in often for v in (i << 32 | j, n * m)]
                a0, b0 = a1, b1
            yield len(x), len(y), ";".join(groups), array.array("q", linked).tobytes()

    def _encode_b(self, pieces: list[str]) -> list[list[int]]:
        """The b ids of pieces as they stand inside a text.

        The model puts a space in front of every text by itself, except of an empty one.  Pieces
        that don't start with a space follow a line feed here, which never joins other characters.
        """
        ids = self._b.encode([p[1:] if p[0] == " " else "\n" + p for p in pieces], num_threads=1)
        return [(x or self._space) if p[0] == " " else x[self._lead:] for p, x in zip(pieces, ids)]

    def pieces_of(self, texts: list[str | None]) -> list[list[Piece] | None]:
        """The aligned pieces of each text, one after the other; None for texts without tokens."""
        cut = [cut_pieces(t) if t else [] for t in texts]
        new = [*{p for pieces in cut for p in pieces if p not in self._cache}]
        if len(self._cache) + len(new) > _CACHE_PIECES:
            self._cache.clear()
            new = [*{p for pieces in cut for p in pieces}]
        if new:
            ids_a = [e.ids for e in self._a.encode_batch_fast(new, add_special_tokens=False)]
            self._cache.update(zip(new, self._align(new, ids_a, self._encode_b(new))))
        found = [[self._cache[p] for p in pieces] for pieces in cut]
        for p in new:
            if len(p) > _LONGEST_CACHED:
                del self._cache[p]
        return [pieces if pieces and None not in pieces else None for pieces in found]


def link_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of all ``docs`` (``doc_id``, ``text``) and count linked ids over the corpus.

    ``byte_level`` is the file of a byte-level tokenizer (a), ``pieces`` that of
    a sentencepiece model (b); strings of special tokens are plain text.  Two
    tokens are linked if they share a group; an id pair's count is the number of
    rows that hold it linked.  Returns for each row ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of
    their a id), ``count_sum`` (over all links) and ``groups_sha256`` of the groups
    written as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that either
    tokenizer changes, have no tokens: zeros and an empty string.  Rows with equal
    or null ids each count.

    Counts go back to blocks of rows with a bounded number of links, not to
    single rows, so a pair that every text holds meets few rows.
    """

    def aligned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = PairAligner.shared(byte_level, pieces)
        block, links, rows = TaskContext.get().partitionId() << 33, 0, []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, found in zip(part.column(0).to_pylist(), aligner.pieces_of(part.column(1).to_pylist())):
                    if found is None:
                        rows.append((block, doc_id, 0, 0, 0, 0, "", [], []))
                        continue
                    n_a, n_b, groups, linked = zip(*found)
                    pair, often = np.frombuffer(b"".join(linked), np.int64).reshape(-1, 2).T
                    pairs, where = np.unique(pair, return_inverse=True)
                    times = np.zeros(len(pairs), np.int64)
                    np.add.at(times, where, often)
                    text = ";".join(groups)
                    rows.append((
                        block, doc_id, sum(n_a), sum(n_b), text.count(";") + 1, int(times.sum()),
                        hashlib.sha256(text.encode()).hexdigest(), pairs, times.astype(np.int32),
                    ))
                    links += len(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                rows = []
                if links > _BLOCK_LINKS:
                    block, links = block + 1, 0

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nothing here refers back to itself, and searching the many small lists for such cycles takes a quarter of the time.
        gc.disable()
        try:
            yield from aligned_rows(batches)
        finally:
            gc.enable()

    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    aligned = write_table(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            align,
            "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>",
        ),
        "aligned_tokens",
    )
    held = write_table(
        aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n")),
        "linked_ids",
    )
    counts = write_table(held.groupBy("pair").agg(F.sum("n").alias("n")), "link_counts")
    a_id = F.shiftright("pair", 32)
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("most"))
    judged = counts.withColumn("a_id", a_id).join(best, "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = held.select("block", "pair").join(judged, "pair")

    def total(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(pair := counts["pair"].to_numpy())
        pair, n, best = pair[order], counts["n"].to_numpy()[order], counts["best"].to_numpy()[order]
        sums, bests = [], []
        for chunk in rows.select(["pairs", "times"]).to_batches():
            for pairs, times in zip(chunk.column(0), chunk.column(1)):
                at = np.searchsorted(pair, pairs.values.to_numpy())
                times = times.values.to_numpy().astype(np.int64)
                sums.append(int((times * n[at]).sum()) if len(at) else 0)
                bests.append(int(times[best[at]].sum()) if len(at) else 0)
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        for name, column in (("n_best", bests), ("count_sum", sums)):
            kept = kept.append_column(name, pa.array(column, pa.int64()))
        return kept.append_column("groups_sha256", rows["groups_sha256"])

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        total,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
