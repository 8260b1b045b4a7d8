"""Edge cases of single jobs that the stored tables hardly hold."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

import oracle
from tallyspark.operators import budget, registers, schedules, training
from tallyspark.plans import upkeep_jobs


def test_budgets_with_only_far_future_rows_have_no_months(spark):
    rows = spark.sql("select * from values ('a', date'2024-12-05'), ('b', date'2026-05-01'), ('c', date'2026-04-30') as t(budget_id, date)")
    months = budget.budget_month_spine(rows).groupBy("budget_id").agg(F.min("month"), F.max("month"), F.count("month")).collect()
    assert {r[0]: r[1:] for r in months} == {
        "a": (dt.date(2024, 9, 1), dt.date(2026, 1, 1), 17), "c": (dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1),
    }


def test_payment_two_days_early_counts_for_every_amount(spark):
    plans = spark.sql(
        "select 'b' budget_id, id, date'2025-01-10' next_date, false completed, op amount_op, false tombstone "
        "from values ('x', 'is'), ('y', 'isapprox'), ('z', 'is') as t(id, op)"
    )
    live = spark.sql("select 'b' budget_id, s schedule, d date from values ('x', date'2025-01-08'), ('y', date'2025-01-08'), ('z', date'2025-01-07') as t(s, d)")
    got = {r.schedule_id: r.status for r in schedules.schedule_status(plans, live, dt.date(2025, 1, 1)).collect()}
    assert got == {"x": "paid", "y": "paid", "z": "scheduled"}


def test_payees_of_unnamed_accounts_are_listed(spark):
    accounts = spark.sql("select * from values ('b', 'a1', null, false), ('b', 'a2', 'Old', true) as t(budget_id, id, name, tombstone)")
    payees = spark.sql("select * from values ('b', 'p1', '', 'a1', false), ('b', 'p2', '', 'a2', false), ('b', 'p3', '', 'a3', false) as t(budget_id, id, name, transfer_acct, tombstone)")
    assert [(r.id, r.name) for r in registers.payee_directory(payees, accounts).collect()] == [("p1", None)]


def test_households_without_any_donor_stay(spark):
    rows = [("i1", "interview", 3, None, None, 10.0, None), ("i2", "interview", None, 0.5, "1", 10.0, None), ("d1", "diary", 0, 0.41, None, None, 9.0)]
    table = spark.createDataFrame(rows, "newid string, survey string, childage int, inc_rank double, bls_urbn string, totexpcq double, foodtot double")
    got = {r.newid: (r.diary_newid, r.relaxation) for r in training.match_households(table).collect()}
    assert got == {"i1": (None, None), "i2": ("d1", 0)}


def test_later_ledger_edits_are_published_too(spark):
    base, own = oracle.data_dir("odd"), tempfile.mkdtemp(prefix="ledger-")
    ledger = spark.read.parquet(f"{base}/ledger_transactions.parquet")
    os.symlink(f"{base}/change_messages.parquet", f"{own}/change_messages.parquet")
    ledger.write.parquet(f"{own}/ledger_transactions.parquet")
    first = {tuple(r) for r in upkeep_jobs.publish_ledger_changes(spark, own).collect()}
    assert first and {tuple(r) for r in upkeep_jobs.publish_ledger_changes(spark, own).collect()} == first
    edited = ledger.first()["id"]
    changed = ledger.withColumn("notes", F.when(F.col("id") == edited, "edited later").otherwise(F.col("notes")))
    changed.write.mode("overwrite").parquet(f"{own}/ledger_transactions.parquet")
    again = {tuple(r) for r in upkeep_jobs.publish_ledger_changes(spark, own).collect()}
    new = again - first
    assert [(r[2], r[3], r[4]) for r in new] == [(edited, "notes", "S:edited later")]
    assert min(r[5] for r in new) > max(r[5] for r in first)
