"""Bulk readers of bank statement files: CSV/TSV, QIF, OFX/QFX and CAMT XML.

A folder of statement files is read with ``spark.read.text(wholetext=True)``
so each file is one row, however many files there are; records are cut out
of the text with ``split`` / ``regexp_extract_all`` and exploded with their
position, and fields are pulled out with ``regexp_extract``.  The format is
taken from the file extension, or from a ``format=<name>`` folder when the
files are laid out by format.  Hundreds of thousands of small files take far
longer to create, list and open than to read; ``bundle_statement_files`` stores
their texts as JSON lines, many to a file, and the reader takes such a folder
too.  Values stay text (``date_text``,
``amount_text``) for the statement cleaning job to type; per-file problems
are returned as error rows instead of failing the whole read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["file", "position", "format", "date_text", "amount_text", "payee_name", "notes", "imported_id"]

# File extensions and the format each one is read as.
EXTENSIONS = {"csv": "csv", "tsv": "tsv", "qif": "qif", "ofx": "ofx", "qfx": "ofx", "xml": "camt", "camt": "camt"}
# QIF field codes: date, amount, payee, memo, check number, cleared flag,
# address, category, and the split fields.
QIF_CODES = "DTPMNCALSEU$%"


def bundle_statement_files(files: DataFrame, folder: str) -> None:
    """Write ``(format, statement, value)``, one row per statement file, as bundles in ``folder``."""
    files.select("format", "statement", "value").hint("rebalance", "format").write.partitionBy("format").json(folder)


def read_statement_files(spark: SparkSession, folder: str, bundled: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(lines, errors)`` for every statement file under ``folder``, or in the bundles there."""
    if bundled:
        raw = spark.read.schema("statement string, value string, format string").json(folder)
    else:
        raw = spark.read.text(folder, wholetext=True)
    cols = raw.columns
    path = F.col("_metadata.file_path")
    ext = F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))
    fmt_by_ext = F.coalesce(*[F.when(ext == e, F.lit(f)) for e, f in EXTENSIONS.items()])
    fmt = F.coalesce(fmt_by_ext, F.col("format")) if "format" in cols else fmt_by_ext
    name = F.col("statement") if "statement" in cols else path
    files = raw.select(name.alias("file"), fmt.alias("format"), F.regexp_replace("value", "^﻿", "").alias("text"))
    parts = [
        _qif(files.where(F.col("format") == "qif")),
        _ofx(files.where(F.col("format") == "ofx")),
        _camt(files.where(F.col("format") == "camt")),
        _csv(files.where(F.col("format").isin("csv", "tsv"))),
    ]
    lines = parts[0][0]
    errors = parts[0][1]
    for l, e in parts[1:]:
        lines = lines.unionByName(l)
        errors = errors.unionByName(e)
    unknown = files.where(F.col("format").isNull()).select("file", F.lit("unknown format").alias("error"))
    return lines.select(*LINE_COLUMNS), errors.unionByName(unknown)


def _error_rows(files: DataFrame, problem: Column, message: str) -> DataFrame:
    return files.where(problem).select("file", F.lit(message).alias("error"))


def _qif(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """QIF: a ``!Type:`` header, ``^`` ends each record, one field per line
    keyed by its first character.  Records without a date or amount are
    dropped; an unknown field code fails the file."""
    body = F.regexp_replace(F.col("text"), r"(?s)^\s*!Type:[^\n]*\n", "")
    bad_header = ~F.col("text").rlike(r"^\s*!Type:")
    fields = F.split(F.col("_rec"), r"\r?\n")
    codes_ok = F.forall(
        F.filter(fields, lambda f: F.length(F.trim(f)) > 0),
        lambda f: F.substring(F.trim(f), 1, 1).isin(*list(QIF_CODES)),
    )
    recs = files.where(~bad_header).select(
        "file", "format", F.posexplode(F.split(body, r"\^\s*(\r?\n|$)")).alias("_pos", "_rec")
    ).where(F.length(F.trim("_rec")) > 0)

    def field(code: str) -> Column:
        vals = F.filter(fields, lambda f: F.substring(F.ltrim(f), 1, 1) == code)
        return F.trim(F.substr(F.ltrim(F.try_element_at(vals, F.lit(1))), F.lit(2)))

    bad_codes = recs.where(~codes_ok).select("file").distinct().withColumn("_bad", F.lit(True))
    good = recs.join(bad_codes, "file", "left_anti")
    lines = good.select(
        "file", (F.col("_pos") + 1).cast("int").alias("position"), "format",
        field("D").alias("date_text"), field("T").alias("amount_text"), field("P").alias("payee_name"),
        field("M").alias("notes"), field("N").alias("imported_id"),
    ).where(F.col("date_text").isNotNull() & F.col("amount_text").isNotNull())
    errors = _error_rows(files, bad_header & (F.col("format") == "qif"), "missing !Type header").unionByName(
        bad_codes.select("file", F.lit("unknown field code").alias("error"))
    )
    return lines, errors


def _tag(block: Column, tag: str) -> Column:
    """Text of ``<tag>`` in SGML (no closing tag) or XML form; entities decoded."""
    v = F.trim(F.regexp_extract(block, rf"(?is)<{tag}>\s*([^<\r\n]*)", 1))
    for ent, ch in (("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        v = F.replace(v, F.lit(ent), F.lit(ch))
    return F.nullif(v, F.lit(""))


def _ofx(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """OFX/QFX: one line per ``STMTTRN`` block; ``FITID`` is the import id,
    the date is the first 8 digits of ``DTPOSTED``; the memo is the notes."""
    blocks = files.select(
        "file", "format",
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(r"(?is)<STMTTRN>(.*?)(?:</STMTTRN>|(?=<STMTTRN>)|</BANKTRANLIST>)"), 1)).alias("_pos", "_b"),
    )
    lines = blocks.select(
        "file", (F.col("_pos") + 1).cast("int").alias("position"), "format",
        F.substring(_tag(F.col("_b"), "DTPOSTED"), 1, 8).alias("date_text"),
        _tag(F.col("_b"), "TRNAMT").alias("amount_text"),
        F.coalesce(_tag(F.col("_b"), "NAME"), _tag(F.col("_b"), "PAYEE")).alias("payee_name"),
        _tag(F.col("_b"), "MEMO").alias("notes"),
        _tag(F.col("_b"), "FITID").alias("imported_id"),
    )
    errors = _error_rows(files, ~F.col("text").rlike("(?i)<STMTTRN>"), "no transactions")
    return lines, errors


def _camt(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CAMT (ISO 20022): one line per ``Ntry``; ``DBIT`` entries are
    negative; the value date wins over the booking date; the payee is the
    creditor of a debit and the debtor of a credit."""
    blocks = files.select(
        "file", "format",
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(r"(?s)<Ntry>(.*?)</Ntry>"), 1)).alias("_pos", "_b"),
    )
    b = F.col("_b")
    debit = F.upper(F.regexp_extract(b, r"<CdtDbtInd>\s*([A-Z]+)", 1)) == "DBIT"
    amount = F.regexp_extract(b, r"<Amt[^>]*>\s*([0-9.,]+)", 1)
    value_date = F.nullif(F.regexp_extract(b, r"(?s)<ValDt>\s*<Dt>([^<]+)</Dt>", 1), F.lit(""))
    booking_date = F.nullif(F.regexp_extract(b, r"(?s)<BookgDt>\s*<Dt>([^<]+)</Dt>", 1), F.lit(""))
    creditor = F.nullif(F.regexp_extract(b, r"(?s)<Cdtr>.*?<Nm>([^<]+)</Nm>", 1), F.lit(""))
    debtor = F.nullif(F.regexp_extract(b, r"(?s)<Dbtr>.*?<Nm>([^<]+)</Nm>", 1), F.lit(""))
    lines = blocks.select(
        "file", (F.col("_pos") + 1).cast("int").alias("position"), "format",
        F.coalesce(value_date, booking_date).alias("date_text"),
        F.when(debit, F.concat(F.lit("-"), amount)).otherwise(amount).alias("amount_text"),
        F.when(debit, creditor).otherwise(debtor).alias("payee_name"),
        F.nullif(F.regexp_extract(b, r"<Ustrd>([^<]*)</Ustrd>", 1), F.lit("")).alias("notes"),
        F.nullif(F.regexp_extract(b, r"<AcctSvcrRef>([^<]*)</AcctSvcrRef>", 1), F.lit("")).alias("imported_id"),
    )
    errors = _error_rows(files, ~F.col("text").rlike("<Ntry>"), "no entries")
    return lines, errors


# CSV header names that map to each statement field (compared lower-cased).
CSV_HEADERS = {
    "date_text": ["date", "booking date", "posted"],
    "amount_text": ["amount", "value"],
    "payee_name": ["payee", "description", "name"],
    "notes": ["notes", "memo"],
    "imported_id": ["id", "reference", "transaction id"],
}


def _csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSV/TSV with a header row; quoted cells may hold the delimiter; blank
    lines are skipped.  Columns are found by header name."""
    delim = F.when(F.col("format") == "tsv", F.lit("\t")).otherwise(F.lit(","))
    rows = files.select(
        "file", "format", delim.alias("_d"), F.posexplode(F.split(F.col("text"), r"\r?\n")).alias("_pos", "_line")
    ).where(F.length(F.trim("_line")) > 0)
    split_re = F.concat(F.col("_d"), F.lit('(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    cells = F.transform(F.split(F.col("_line"), split_re), lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1"))
    t = rows.withColumn("_cells", cells)
    header = t.where(F.col("_pos") == 0).select("file", F.transform("_cells", lambda c: F.lower(c)).alias("_h"))
    body = t.where(F.col("_pos") > 0).join(header, "file")

    def col_of(names: list[str]) -> Column:
        idx = F.coalesce(*[F.nullif(F.array_position("_h", n), F.lit(0)) for n in names])
        return F.nullif(F.try_element_at("_cells", idx.cast("int")), F.lit(""))

    lines = body.select(
        "file", F.col("_pos").cast("int").alias("position"), "format",
        *[col_of(names).alias(field) for field, names in CSV_HEADERS.items()],
    )
    no_date = header.where(~F.exists("_h", lambda h: h.isin(*CSV_HEADERS["date_text"]))).select(
        "file", F.lit("no date column").alias("error")
    )
    return lines, no_date
