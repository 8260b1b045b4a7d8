"""Envelope and tracking rollovers against month-by-month loops."""

from __future__ import annotations

import datetime as dt
import random

from tallyspark.operators.budget import envelope_balances, tracking_balances

CATS = "id string, budget_id string, is_income boolean, group_is_income boolean, tombstone boolean"


def _months(n):
    return [dt.date(2024 + (m // 12), m % 12 + 1, 1) for m in range(n)]


def _random_cells(seed, n_cats=60, n_months=14):
    rnd = random.Random(seed)
    activity, budgets = [], []
    for c in range(n_cats):
        for m in _months(n_months):
            activity.append(("b", f"c{c}", m, rnd.choice([0, -rnd.randint(1, 900), rnd.randint(1, 300)]), 0))
            if rnd.random() < 0.7:
                carry = rnd.choice([True, False, None])
                budgets.append((f"{m:%Y%m}c{c}", "b", m, f"c{c}", rnd.randint(0, 600), carry))
    return activity, budgets


def test_envelope_and_tracking_match_loops(spark):
    activity, budgets = _random_cells(5)
    act = spark.createDataFrame(activity, "budget_id string, category string, month date, activity long, n_rows long")
    bm = spark.createDataFrame(budgets, "id string, budget_id string, month date, category string, amount long, carryover boolean")
    cats = spark.createDataFrame([(f"c{c}", "b", c % 7 == 0, False, False) for c in range(60)], CATS)
    env = {(r["category"], r["month"]): r["leftover"] for r in envelope_balances(act, cats, bm).collect()}
    trk = {(r["category"], r["month"]): r["leftover"] for r in tracking_balances(act, cats, bm).collect()}
    cells = {(b[3], b[2]): (b[4], bool(b[5])) for b in budgets}
    acts = {(a[1], a[2]): a[3] for a in activity}
    for c in range(60):
        cat, income = f"c{c}", c % 7 == 0
        prev_env, prev_trk, prev_carry = None, None, False
        for m in _months(14):
            budgeted, carry = cells.get((cat, m), (0, False))
            a = acts[(cat, m)]
            if not income:
                carried = 0 if prev_env is None else (prev_env if prev_env > 0 or prev_carry else 0)
                prev_env = budgeted + a + carried
                assert env[(cat, m)] == prev_env
            else:
                assert (cat, m) not in env
            base = budgeted - a if income else budgeted + a
            prev_trk = base + (prev_trk if prev_trk is not None and prev_carry else 0)
            assert trk[(cat, m)] == prev_trk
            prev_carry = carry
