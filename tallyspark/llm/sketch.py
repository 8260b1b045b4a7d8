"""Counting sketches merged from all partitions, used to rule items out early.

Every item is hashed to a cell and each partition counts its own cells.  Their
sums can only overestimate an item, so items in cells below a threshold are
rare for certain.  What reaches the workers is one bit per cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE = 1 << 20
MOST_CELLS = 1 << 30


def cells_for(items: int) -> int:
    """A power of two of at least ``items`` cells, at most 2^30 (128 MB of bits).

    Beyond that bound the sketch rules out fewer items, and none wrongly.
    """
    return min(MOST_CELLS, 1 << max(16, int(items).bit_length()))


def count_cells(cells: np.ndarray) -> pa.RecordBatch:
    """One partition's counts, ready to be merged."""
    cell, n = np.unique(cells, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), pa.array(n.astype(np.int64))], names=["cell", "n"])


def frequent_cells(counts: DataFrame, least: int, cells: int) -> np.ndarray:
    """Merge partition ``counts`` (``cell``, ``n``) into one bit per cell: whether its sum is at least ``least``."""

    def pack(held: pa.Table) -> pa.Table:
        bits = np.zeros(_SLICE, bool)
        bits[held["cell"].to_numpy() % _SLICE] = True
        return pa.table({"slice": held["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    kept = counts.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slices = kept.select((F.col("cell") / _SLICE).cast("long").alias("slice"), "cell").groupBy("slice").applyInArrow(
        pack, "slice long, bits binary"
    )
    merged = np.zeros(max(cells, _SLICE) // 8, np.uint8)
    for row in slices.toLocalIterator():
        merged[row["slice"] * (_SLICE // 8) :][: _SLICE // 8] = np.frombuffer(row["bits"], np.uint8)
    return merged


def is_frequent(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each of ``cells`` is set in the result of ``frequent_cells``."""
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
