"""Packing documents into training sequences by the sum-of-squares rule.

Partly filled sequences are tracked only by how many stand at each fill level.
Each document goes where the sum of the squared counts ends up smallest, which
keeps any level from piling up and so leaves few sequences open.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tokens import CachedEncoder

_BATCH_DOCS = 512
SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class SumOfSquaresPacker:
    """Places pieces of token counts below ``size`` into sequences of ``size`` tokens, one by one."""

    def __init__(self, size: int):
        self.size, self.gap, self.sequences = size, 0, 0
        self._count = np.zeros(size + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def new_sequence(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def place(self, n: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``n`` tokens (0 < n < size)."""
        count, size = self._count, self.size
        # Change of the sum of squares if the piece goes on top of level 0 .. size - n.
        change = 2 * (count[n:] - count[: size - n + 1]) + 2
        change[0] = 2 * count[n] + 1
        change[-1] = 1 - 2 * count[size - n]
        usable = count[: size - n + 1] > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = size - n - int(np.argmin(change[::-1]))  # ties: the fullest sequence
        return self._put(level, n)

    def _put(self, level: int, n: int) -> tuple[int, int]:
        if level:
            sequence = self._open[level].pop()
            self._count[level] -= 1
            self.gap -= n
        else:
            sequence = self.new_sequence()
            self.gap += self.size - n
        if level + n < self.size:
            self._open[level + n].append(sequence)
            self._count[level + n] += 1
        return sequence, level

    def fullest(self) -> int:
        """Level of the fullest open sequence, 0 if none is open."""
        levels = np.flatnonzero(self._count)
        return int(levels[-1]) if len(levels) else 0

    def fill(self, most: int) -> tuple[int, int, int]:
        """Put up to ``most`` tokens on the fullest open sequence: sequence, offset, tokens put."""
        level = self.fullest()
        n = min(most, self.size - level)
        return *self._put(level, n), n


def _pack(docs: Iterator[tuple[int | None, bytes]], size: int) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, doc_tokens, sequence, offset, ids) of a stream of documents.

    The last documents of the stream are held back and cut to fill the
    sequences still open; the tokens then left over form sequences whose
    lengths are powers of two, which need no padding.
    """
    packer, held, held_tokens = SumOfSquaresPacker(size), deque(), 0

    def piece(doc_id, ids, start, n, sequence, offset):
        return doc_id, start, n, len(ids) // 4, sequence, offset, ids[4 * start : 4 * (start + n)]

    for doc_id, ids in docs:
        total = len(ids) // 4
        whole = total - total % size
        for start in range(0, whole, size):
            yield piece(doc_id, ids, start, size, packer.new_sequence(), 0)
        if total > whole:
            held.append((doc_id, ids, whole))
            held_tokens += total - whole
        while held and held_tokens - (n := len(held[0][1]) // 4 - held[0][2]) >= packer.gap + size:
            first_id, first_ids, start = held.popleft()
            held_tokens -= n
            yield piece(first_id, first_ids, start, n, *packer.place(n))

    sequence, offset, room = 0, 0, 0
    for doc_id, ids, start in held:
        total = len(ids) // 4
        while start < total:
            if packer.gap:
                at, level, n = packer.fill(total - start)
                yield piece(doc_id, ids, start, n, at, level)
            else:
                if not room:
                    room = min(size, 1 << (held_tokens.bit_length() - 1))
                    sequence, offset = packer.new_sequence(), 0
                n = min(room, total - start)
                yield piece(doc_id, ids, start, n, sequence, offset)
                room, offset = room - n, offset + n
            start, held_tokens = start + n, held_tokens - n


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack the tokens of all ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: its ``start`` and ``length`` in
    the document's ids, ``doc_tokens``, the ``sequence_id`` and ``offset``
    where it lies, and its ``ids`` (little-endian unsigned 32-bit).  ``size``
    must be a power of two.  Each document ends with ``end_id``; a null or empty
    text is just that id.  Equal or null ids are separate documents.  Every
    input partition packs its own documents, so nothing is shuffled.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    closing = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        encoder = CachedEncoder.shared(tokenizer)

        def encoded():
            for batch in batches:
                for at in range(0, batch.num_rows, _BATCH_DOCS):
                    part = batch.slice(at, _BATCH_DOCS)
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                        yield doc_id, ids + closing

        rows, tokens = [], 0
        for row in _pack(encoded(), size):
            rows.append(row)
            tokens += row[2]
            if tokens > 1 << 20:
                yield _piece_batch(rows, first)
                rows, tokens = [], 0
        if rows:
            yield _piece_batch(rows, first)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def _piece_batch(rows: list[tuple], first: int) -> pa.RecordBatch:
    doc_id, start, length, total, sequence, offset, ids = zip(*rows)
    number = pa.int64()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id, number), pa.array(start, number), pa.array(length, number), pa.array(total, number),
            pa.array([first + s for s in sequence], number), pa.array(offset, number), pa.array(ids, pa.binary()),
        ],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
