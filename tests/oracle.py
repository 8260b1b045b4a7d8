"""Compare a Spark job's result with its reference SQL run by DuckDB.

The reference SQL runs over the same Parquet tables, each registered as a
view under its table name.  Rows are compared as multisets after
normalising values: floats are rounded, dates and decimals are turned into
text, arrays into tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "ledger_transactions", "accounts", "payees", "categories", "budget_months", "rules",
    "schedules", "statement_lines", "change_messages", "survey_households",
    "labelled_transactions", "feedback", "merge_requests", "saved_filters", "user_entries", "received_documents",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    statements = [s for s in sql.split(";") if s.strip()]
    for s in statements[:-1]:
        con.execute(s)
    cur = con.execute(statements[-1])
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def compare(df, sql: str, base: str, digits: int = 6) -> list[str]:
    """Differences between the job result and the reference SQL (empty when equal)."""
    problems = []
    cols, expected = run_sql(duck(base), sql)
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
        return problems
    got = normalised([tuple(r) for r in df.collect()], digits)
    want = normalised(expected, digits)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    if missing or extra or got != want:
        problems.append(f"rows differ: {len(missing)} only in sql, {len(extra)} only in spark")
        for r in missing[:3]:
            problems.append(f"  sql only:   {r}")
        for r in extra[:3]:
            problems.append(f"  spark only: {r}")
    return problems
