"""Column functions on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.amounts import amount_bin, clean_amounts, round_half_up
from tallyspark.functions.dates import clean_dates
from tallyspark.functions.text import fold_text, normalize_payee_serving, normalize_payee_training, note_tags


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_clean_amounts(spark):
    cases = {
        "3,45": 345, "3.456": 345600, "3'456.78": 345678, "(3.45)": -345, "1.234,56": 123456,
        "-12.00": -1200, "−12.5": -1250, " 1 234.5 ": 123450, "": None, "abc": None, "12a": None,
        "1,234.56": 123456, "0.005": 500, "0.0050": 1, "-0.0050": 0, "7": 700,
    }
    got = _values(spark, [(k,) for k in cases], "t string", clean_amounts(F.col("t")))
    assert dict(zip(cases, got)) == cases


def test_round_half_up(spark):
    got = _values(spark, [(-2.5,), (2.5,), (-0.5,), (1.49,)], "x double", round_half_up(F.col("x")))
    assert got == [-2, 3, 0, 1]


def test_clean_dates(spark):
    cases = [
        ("ofx", "20240305120000[-5:EST]", dt.date(2024, 3, 5)),
        ("qif", "3/5/24", dt.date(2024, 3, 5)),
        ("qif", "03/05/2024", dt.date(2024, 3, 5)),
        ("camt", "2024-03-05", dt.date(2024, 3, 5)),
        ("csv", " 2024-3-5 ", dt.date(2024, 3, 5)),
        ("csv", "03/05/2024", dt.date(2024, 3, 5)),
        ("csv", "05.03.2024", dt.date(2024, 3, 5)),
        ("csv", "02/30/2024", None),
        ("camt", "2024-3-5", None),
        ("qif", "2024-03-05", None),
        ("ofx", "2024", None),
    ]
    got = _values(spark, [(f, t) for f, t, _ in cases], "f string, t string", clean_dates(F.col("t"), F.col("f")))
    assert got == [d for _, _, d in cases]


def test_payee_keys(spark):
    rows = [("Cafe # 12",), ("Gym 24",), ("A 1234 B",), ("shop*AB12 x",)]
    train = _values(spark, rows, "p string", normalize_payee_training(F.col("p")))
    serve = _values(spark, rows, "p string", normalize_payee_serving(F.col("p")))
    assert train == ["CAFE", "GYM", "A 1234 B", "SHOP X"]
    assert serve == ["CAFE # 12", "GYM 24", "A B", "SHOP X"]


def test_fold_text_is_idempotent(spark):
    rows = [("Bäckerei Morgenrot",), ("ŁÓDŹ Straße",), ("Œuvre",)]
    once = _values(spark, rows, "n string", fold_text(F.col("n")))
    assert once == ["backerei morgenrot", "lodz strasse", "oeuvre"]
    twice = _values(spark, [(x,) for x in once], "n string", fold_text(F.col("n")))
    assert twice == once


def test_note_tags(spark):
    rows = [("dinner #trip ##notatag #food",), ("#a#b",), (None,), ("##x #y",)]
    got = _values(spark, rows, "n string", note_tags(F.col("n")))
    assert got == [["#trip", "#food"], ["#a", "#b"], [], ["#y"]]


def test_amount_bins(spark):
    got = _values(spark, [(19.99,), (-20.0,), (None,), (149.0,), (500.0,)], "a double", amount_bin(F.col("a")))
    assert got == ["low", "medium_low", "low", "medium", "high"]
