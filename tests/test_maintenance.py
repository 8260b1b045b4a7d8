"""Duplicate merges, account closing and backdating on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators.maintenance import close_accounts, duplicate_pairs, merge_duplicates
from tallyspark.operators.recurring import backdate_recurring

D = dt.date
LIVE = "budget_id string, id string, is_parent boolean, is_child boolean, account string, amount long, date date, imported_id string"
LEDGER = "id string, amount long, date date, payee string, category string, notes string, imported_id string, imported_payee string, schedule string"


def test_duplicates_pair_one_to_one_and_keep_the_imported_row(spark):
    live = spark.createDataFrame(
        [
            ("b", "m1", False, False, "acc", -500, D(2024, 1, 10), None),
            ("b", "m2", False, False, "acc", -500, D(2024, 1, 11), None),
            ("b", "i1", False, False, "acc", -500, D(2024, 1, 12), "FIT1"),
            ("b", "i2", False, False, "acc", -500, D(2024, 1, 30), "FIT2"),
            ("b", "m3", False, False, "acc", -700, D(2024, 1, 12), None),
        ],
        LIVE,
    )
    pairs = {(r["a_id"], r["b_id"]) for r in duplicate_pairs(live).collect()}
    assert pairs == {("m2", "i1")}
    ledger = spark.createDataFrame(
        [("m2", -500, D(2024, 1, 11), "p1", "c1", "lunch", None, None, None),
         ("i1", -500, D(2024, 1, 12), None, None, "", "FIT1", "SHOP 1", None)],
        LEDGER,
    )
    merged = merge_duplicates(ledger, spark.createDataFrame([("b", "m2", "i1")], "budget_id string, a_id string, b_id string")).first()
    assert (merged["kept_id"], merged["deleted_id"]) == ("i1", "m2")
    assert (merged["payee"], merged["category"], merged["notes"], merged["imported_id"]) == ("p1", "c1", "lunch", "FIT1")


def test_close_accounts(spark):
    accounts = spark.createDataFrame(
        [("b", "open", False, False, False, 1.0), ("b", "full", True, False, False, 2.0), ("b", "empty", True, False, False, 3.0)],
        "budget_id string, id string, closed boolean, offbudget boolean, tombstone boolean, sort_order double",
    )
    live = spark.createDataFrame(
        [("b", "x1", False, False, "full", 250, D(2024, 1, 1), None), ("b", "x2", False, False, "open", 100, D(2024, 1, 1), None)],
        LIVE,
    ).withColumn("transfer_id", F.lit(None).cast("string"))
    requests = spark.createDataFrame([("b", "full", False), ("b", "empty", False)], "budget_id string, account string, force boolean")
    got = {(r["account"], r["action"], r["amount"]) for r in close_accounts(accounts, live, requests, D(2025, 1, 1)).collect()}
    assert got == {("empty", "delete_account", None), ("full", "transfer_out", -250), ("open", "transfer_in", 250)}


def test_backdate_stops_at_the_first_gap(spark):
    rows = [("b", "p", f"r{i}", D(2024, 3, 4) - dt.timedelta(days=7 * i), -1000) for i in range(6)]
    rows = [r for r in rows if r[2] != "r4"]  # a missing week four periods back
    rows_df = spark.createDataFrame(rows, "budget_id string, payee string, id string, date date, amount long")
    found = spark.createDataFrame(
        [("b", "p", "weekly", D(2024, 2, 19), -1000)], "budget_id string, payee string, pattern string, first_date date, amount long"
    )
    out = backdate_recurring(found, rows_df).first()
    # From 2024-02-19 back: 02-12 exists, 02-05 is missing, so the start moves one week.
    assert (out["periods_back"], out["start_date"]) == (1, D(2024, 2, 12))


def test_statement_reconciliation_locks_or_adjusts(spark):
    from tallyspark.operators.maintenance import reconcile_statements

    live = spark.createDataFrame(
        [("b", "r1", False, "acc", 100, D(2024, 1, 1), True), ("b", "r2", False, "acc", -30, D(2024, 1, 5), True),
         ("b", "r3", False, "acc", -20, D(2024, 1, 6), False), ("b", "r4", False, "acc", 999, D(2024, 2, 1), True)],
        "budget_id string, id string, is_parent boolean, account string, amount long, date date, cleared boolean",
    )
    statements = spark.createDataFrame(
        [("b", "acc", D(2024, 1, 31), 70), ("b", "acc", D(2024, 1, 10), 50), ("b", "other", D(2024, 1, 10), 0)],
        "budget_id string, account string, statement_date date, closing_balance long",
    )
    got = {(r["account"], r["statement_date"]): (r["cleared_balance"], r["difference"], r["action"], r["rows_locked"])
           for r in reconcile_statements(live, statements).collect()}
    assert got == {
        ("acc", D(2024, 1, 31)): (70, 0, "lock", 2),
        ("acc", D(2024, 1, 10)): (70, -20, "adjust", 0),
        ("other", D(2024, 1, 10)): (0, 0, "lock", 0),
    }
