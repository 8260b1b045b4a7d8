"""Web archives (WARC) and their merged index of captures.

Pages are written as WARC records; a page whose payload another one holds
becomes a revisit record without the payload.  Reading an archive file gives a
run of index entries sorted by URL key and time.  The runs are cut into ranges
of keys and each range merges its parts of all runs with a loser tree, so the
index as a whole lists every URL's captures in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_output_path, write_table

_ENTRY = (
    "url_key string, captured_at string, page_id long, run string, position long, record_offset long, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long"
)


def url_key(url: str | None) -> str:
    """Host labels from the top domain down, then path and query; empty for a null URL."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def write_archives(pages: DataFrame, least_shared: int = 1000, captured_at: str = "2024-01-01T00:00:00Z", records: int = 1000) -> str:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record; returns the folder.

    Of equal payloads of at least ``least_shared`` bytes the one with the largest
    ``page_id`` is stored, the others refer to it.  A null page is empty, a null
    URL has no target line.  A file has at most ``records`` records.  All pages
    carry the crawl's time ``captured_at``.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), html.alias("html"),
        F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest"),
    )
    kept = write_table(
        sized.where(F.col("bytes") >= least_shared).groupBy("digest").agg(
            F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("pages")
        ).where("pages > 1").drop("pages"),
        "stored_payloads",
    )
    eol, revisit = "\r\n", F.col("page_id") < F.col("stored_id")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{eol}Content-Type: text/html; charset=utf-8{eol}Content-Length: "), F.col("bytes"), F.lit(eol * 2))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{eol}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{eol}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{eol}WARC-Date: {captured_at}"),
        F.coalesce(F.concat(F.lit(f"{eol}WARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit(f"{eol}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"{eol}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{eol}WARC-Refers-To: <urn:page:"),
            F.col("stored_id"), F.lit(">"),
        )).otherwise(""),
        F.lit(f"{eol}Content-Type: application/http; msgtype=response{eol}Content-Length: "), F.octet_length(block), F.lit(eol * 2), block,
    )
    folder = new_output_path(pages.sparkSession, "web_archives")
    sized.join(kept, "digest", "left").select(record.alias("record")).write.option("lineSep", eol * 2).option(
        "maxRecordsPerFile", records
    ).text(folder)
    return folder


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of one archive file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
        headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        size = int(headers["content-length"])
        yield at, headers, content[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _page(value: str | None) -> int | None:
    found = re.search(r"page:(-?\d+)", value or "")
    return int(found[1]) if found else None


def _entry(run: str, at: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "revisit":
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (
        url_key(headers.get("warc-target-uri")), headers["warc-date"], _page(headers["warc-record-id"]), run, at,
        headers["warc-type"], size, digest, _page(headers.get("warc-refers-to")),
    )


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there, so a step replays one path."""

    def __init__(self, runs: list[Iterator], key: Callable):
        self._runs, self._key = runs, key
        self._heads = [next(r, None) for r in runs]
        self._losers = [0] * max(1, len(runs))
        self._losers[0] = self._play(1) if runs else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and (self._key(x), a) <= (self._key(y), b))

    def _play(self, node: int) -> int:
        k = len(self._runs)
        if node >= k:
            return node - k
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self._losers[node] = (a, b) if self._before(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator:
        k = len(self._runs)
        while k and (head := self._heads[winner := self._losers[0]]) is not None:
            yield head
            self._heads[winner] = next(self._runs[winner], None)
            node = (winner + k) // 2
            while node >= 1:
                if self._before(self._losers[node], winner):
                    winner, self._losers[node] = self._losers[node], winner
                node //= 2
            self._losers[0] = winner


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def merged_index(spark, folder: str, range_entries: int = 200_000) -> DataFrame:
    """Index of all records in the archives of ``folder``, ordered by URL key, time and page.

    One row per record: its key, time, page, file (``run``), offset, type, size and
    digest of the full payload, and for revisits the page that holds it.
    """
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _ENTRY.split(", "))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                run = sorted((_entry(path, *r) for r in read_records(content.as_py())), key=_order)
                if run:
                    yield _batch([(*e[:4], i, *e[4:]) for i, e in enumerate(run)], schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = write_table(files.mapInArrow(index, _ENTRY), "capture_runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            names = batch.column(3).to_pylist()
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]] + [len(names)]
            for a, b in zip(cuts, cuts[1:]):
                parts.setdefault(names[a], []).append(batch.slice(a, b - a))
        rows = lambda held: (row for b in held for row in zip(*(c.to_pylist() for c in b.columns)))
        out: list[tuple] = []
        for entry in LoserTree([rows(held) for held in parts.values()], _order):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    ranges = max(1, -(-runs.count() // range_entries))
    cut = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    return cut.sortWithinPartitions("run", "position").mapInArrow(merge, _ENTRY)
