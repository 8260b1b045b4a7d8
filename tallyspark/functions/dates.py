"""Date column functions: statement date parsing and month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_ws

# Dates before this day are not valid ledger dates.
MIN_LEDGER_DATE = dt.date(1995, 1, 1)


def ymd_to_date(y: Column, m: Column, d: Column) -> Column:
    """Date from integer parts; null for impossible days such as 02/30."""
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _parts(text: Column, pattern: str, order: tuple[int, int, int]) -> tuple[Column, ...]:
    return tuple(F.regexp_extract(text, pattern, i).try_cast("int") for i in order)


def clean_dates(text: Column, fmt: Column) -> Column:
    """Parse a statement date in the field order of its file format.

    ofx: first 8 characters YYYYMMDD; qif: M/D/YY or M/D/YYYY (two-digit
    years are 20YY); camt: YYYY-MM-DD; csv: YYYY-M-D, M/D/YYYY or D.M.YYYY.
    """
    t = trim_ws(text)
    f = F.lower(fmt)

    ofx_re = r"^([0-9]{4})([0-9]{2})([0-9]{2})"
    ofx = F.when(t.rlike(ofx_re), ymd_to_date(*_parts(t, ofx_re, (1, 2, 3))))

    qif_re = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
    qm, qd, qy = _parts(t, qif_re, (1, 2, 3))
    qy = F.when(F.length(F.regexp_extract(t, qif_re, 3)) == 2, qy + 2000).otherwise(qy)
    qif = F.when(t.rlike(qif_re), ymd_to_date(qy, qm, qd))

    camt_re = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    camt = F.when(t.rlike(camt_re), ymd_to_date(*_parts(t, camt_re, (1, 2, 3))))

    iso_re = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    us_re = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    eu_re = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
    csv = (
        F.when(t.rlike(iso_re), ymd_to_date(*_parts(t, iso_re, (1, 2, 3))))
        .when(t.rlike(us_re), ymd_to_date(*_parts(t, us_re, (3, 1, 2))))
        .when(t.rlike(eu_re), ymd_to_date(*_parts(t, eu_re, (3, 2, 1))))
    )
    return (
        F.when(f == "ofx", ofx)
        .when(f == "qfx", ofx)
        .when(f == "qif", qif)
        .when(f == "camt", camt)
        .when(f.isin("csv", "tsv"), csv)
    )


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def month_end(month: Column) -> Column:
    return F.last_day(month)


def lit_date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_spine(start: Column, end: Column) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))


def as_instant(df, name: str) -> Column:
    """A timestamp column as an instant (TimestampType).

    Tables store event times as UTC wall-clock values without a zone; they
    are read as ``timestamp_ntz`` and turned into the same instant whatever
    the session time zone is.
    """
    from pyspark.sql.types import TimestampNTZType

    col = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.convert_timezone(F.lit("UTC"), F.lit(tz), col).cast("timestamp")
    return col
