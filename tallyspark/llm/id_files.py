"""Token-id files: ids in byte or bit planes, compressed plane by plane.

A file holds the ids of many documents as one stream, cut into chunks of a
fixed number of ids.  Each chunk is transposed: all lowest bytes (or bits)
come first, then the next ones, and every such plane is compressed on its own
with zstandard.  The high planes of ids are nearly constant and almost vanish.

Layout: magic, the planes of chunk after chunk, the document index, the chunk
index, and a fixed-size tail that says where both indexes start.  A reader
finds any chunk from the index without touching the others.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tokens import CachedEncoder
from tallyspark.session import new_output_path, write_table

MAGIC = b"IDPLANE1"
_TAIL = struct.Struct("<QQQQ8s")
_BATCH_DOCS = 512


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of one chunk: 4 byte planes (``bits`` 8) or 32 bit planes (``bits`` 1)."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        return [np.packbits(columns[:, i]).tobytes() for i in range(32)]
    return [columns[:, i].tobytes() for i in range(4)]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ids of one chunk of ``n`` ids."""
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if bits == 1:
        flat = np.stack([np.unpackbits(r, count=n) for r in rows], axis=1)
        return np.packbits(flat, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.ascontiguousarray(np.stack(rows, axis=1)).reshape(-1).view("<u4")


class IdFileWriter:
    """Writes one file; memory is bounded by one chunk and the two indexes."""

    def __init__(self, out, chunk_ids: int = 1 << 16, plane_bits: int = 8, level: int = 1):
        import zstandard

        self._out, self._chunk, self._bits = out, chunk_ids * 4, plane_bits
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._open, self._at = bytearray(), len(MAGIC)
        self._chunks: list[list[int]] = []
        self._docs: list[tuple[int | None, int]] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append((doc_id, len(ids) // 4))
        self._open += ids
        while len(self._open) >= self._chunk:
            self._flush(self._chunk)

    def _flush(self, size: int) -> None:
        ids = np.frombuffer(bytes(self._open[:size]), "<u4")
        del self._open[:size]
        planes = [self._zstd.compress(p) for p in to_planes(ids, self._bits)]
        self._chunks.append([self._at, len(ids), *map(len, planes)])
        for p in planes:
            self._out.write(p)
            self._at += len(p)

    def close(self) -> None:
        if self._open:
            self._flush(len(self._open))
        sink = pa.BufferOutputStream()
        table = pa.table({
            "doc_id": pa.array([d for d, _ in self._docs], pa.int64()),
            "n_tokens": pa.array([n for _, n in self._docs], pa.int64()),
        })
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        docs = self._zstd.compress(sink.getvalue().to_pybytes())
        chunks = np.array(self._chunks, "<i8").tobytes()
        self._out.write(docs + chunks + _TAIL.pack(self._at, len(docs), len(self._chunks), self._bits, MAGIC))


class IdFileReader:
    """Reads the document index and any chunk of one file."""

    def __init__(self, source):
        import zstandard

        self._in, self._zstd = source, zstandard.ZstdDecompressor()
        source.seek(source.size() - _TAIL.size)
        at, docs, chunks, self._bits, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        source.seek(at)
        self.documents = pa.ipc.open_stream(self._zstd.decompress(source.read(docs))).read_all()
        width = 2 + 32 // self._bits
        self.chunk_index = np.frombuffer(source.read(chunks * width * 8), "<i8").reshape(chunks, width)

    def chunk(self, i: int) -> np.ndarray:
        at, n, *sizes = self.chunk_index[i].tolist()
        self._in.seek(at)
        return from_planes([self._zstd.decompress(self._in.read(s)) for s in sizes], n, self._bits)

    def texts(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, one chunk in memory at a time."""
        rest, following = np.empty(0, "<u4"), 0
        columns = self.documents.to_pydict()
        for doc_id, n in zip(columns["doc_id"], columns["n_tokens"]):
            parts = [rest]
            have = len(rest)
            while have < n:
                parts.append(self.chunk(following))
                have += len(parts[-1])
                following += 1
            rest = np.concatenate(parts) if len(parts) > 1 else rest
            yield doc_id, rest[:n]
            rest = rest[n:]


def write_id_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
    chunk_ids: int = 1 << 16, plane_bits: int = 8,
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into id files in ascending ``doc_id`` order.

    Returns one row per file: ``shard`` (files in order), ``path``, ``n_docs``,
    ``n_ids``.  Every document ends with ``end_id``; a null or empty text is
    just that id.  Rows with equal or null ids all stay (nulls come first).
    Each attempt of a task writes a file of its own name and only the attempt
    that Spark accepts is listed, so a lost executor leaves no wrong file.
    """
    root = folder or new_output_path(docs.sparkSession, "id_files")
    closing = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, out, n_docs, n_ids = CachedEncoder.shared(tokenizer), None, None, 0, 0
        shard = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(root)
        path = f"{base}/shard-{shard:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            if writer is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(path)
                writer = IdFileWriter(out, chunk_ids, plane_bits)
            for at in range(0, batch.num_rows, _BATCH_DOCS):
                part = batch.slice(at, _BATCH_DOCS)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    writer.add(doc_id, ids + closing)
                    n_docs, n_ids = n_docs + 1, n_ids + len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            name = f"{root}/{path.rsplit('/', 1)[1]}"
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "shard long, path string, n_docs long, n_ids long")
    return write_table(written, "id_file_list")


def read_id_files(files: DataFrame) -> DataFrame:
    """Read every document back from the files that ``write_id_files`` lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it in all
    files), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("shard", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    spread = placed.repartitionByRange(max(1, files.count()), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as source:
                    rows, size = [], 0
                    for doc_id, ids in IdFileReader(source).texts():
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size > 1 << 20:
                            yield _document_batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _document_batch(rows)

    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "start", "n_tokens", "ids"]
    )
