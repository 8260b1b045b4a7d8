"""Goal funding and month-end cleanup against plain loops."""

from __future__ import annotations

import oracle

from tallyspark.operators.goals import allocate_by_priority, month_end_cleanup
from tallyspark.plans import budget_jobs


def test_priority_allocation_matches_a_loop(spark):
    # Made-up requests: priority 0 overdraws, later priorities get what is left.
    reqs = [("b", "c1", 0, 500), ("b", "c2", 1, 400), ("b", "c3", 1, 300), ("b", "c4", 2, 200), ("b2", "d1", 1, 100)]
    order = [("b", "c1", 3.0), ("b", "c2", 2.0), ("b", "c3", 1.0), ("b", "c4", 0.0), ("b2", "d1", 1.0)]
    available = [("b", 800), ("b2", 50)]
    got = {
        (r["budget_id"], r["category"]): r["budgeted"]
        for r in allocate_by_priority(
            spark.createDataFrame(reqs, "budget_id string, category string, priority int, requested long"),
            spark.createDataFrame(available, "budget_id string, available long"),
            spark.createDataFrame(order, "budget_id string, category string, sort_order double"),
        ).collect()
    }
    expect = {}
    for budget, avail in available:
        spent = 0
        rows = sorted((r for r in reqs if r[0] == budget), key=lambda r: (r[2], dict(((o[1], o[2]) for o in order))[r[1]], r[1]))
        for _, cat, prio, amount in rows:
            funded = amount if prio == 0 else min(amount, max(0, avail - spent))
            expect[(budget, cat)] = funded
            spent += amount
    assert got == expect


ROLES = "budget_id string, pool string, category string, kind string, weight long"


def test_cleanup_lines_are_read_as_roles(spark):
    from tallyspark.operators.goals import cleanup_roles, extract_goals

    notes = {"a": "#cleanup source", "c": "#cleanup sink 3\n#cleanup sink 9", "d": "#cleanup Trips source\n#cleanup sink",
             "e": "#cleanup Summer trips sink 2", "f": "#cleanup Trips", "g": "#cleanup", "h": None}
    categories = spark.createDataFrame([("b", k, v, None) for k, v in notes.items()], "budget_id string, id string, note string, tombstone boolean")
    got = {tuple(r) for r in cleanup_roles(extract_goals(categories)).select("category", "pool", "kind", "weight").collect()}
    assert got == {("a", "", "source", 1), ("c", "", "sink", 3), ("d", "Trips", "source", 1), ("d", "", "sink", 1),
                   ("e", "Summer trips", "sink", 2), ("f", "Trips", "member", 1)}


def test_cleanup_of_groups_and_sinks_matches_a_loop(spark):
    left = {"g1": 500, "g2": -120, "g3": 0, "only": 70, "src": 301, "low": -40, "kept": -99, "s1": 10, "s2": 0}
    roles = [("Trips", "g1", "source", 1), ("Trips", "g2", "member", 1), ("Trips", "g3", "sink", 1), ("Alone", "only", "source", 1),
             ("", "src", "source", 1), ("", "s1", "sink", 1), ("", "s2", "sink", 2)]
    to_budget = 100

    def settle(pool, members, cash):
        change = dict.fromkeys(left, 0)
        for _, cat, kind, _ in [r for r in roles if r[0] == pool and r[2] == "source"]:
            change[cat] -= max(left[cat], 0)
            cash += max(left[cat], 0)
        for cat in members:
            if left[cat] < 0 and cat != "kept":
                part = min(-left[cat], cash)
                change[cat] += part
                cash -= part
        sinks = [(r[1], r[3]) for r in roles if r[0] == pool and r[2] == "sink"]
        total, done, seen = sum(w for _, w in sinks), 0, 0
        for cat, weight in sinks:
            seen += weight
            change[cat] += cash * seen // total - done
            done = cash * seen // total
        return change

    first = settle("Trips", ["g2"], 0)
    for cat, n in first.items():
        left[cat] += n
    second = settle("", list(left), to_budget - sum(first.values()))
    want = {cat: first[cat] + second[cat] for cat in left if first[cat] + second[cat]}
    before = {cat: left[cat] - first[cat] for cat in left}
    got = month_end_cleanup(
        spark.createDataFrame([("b", cat, n, cat == "kept") for cat, n in before.items()],
                              "budget_id string, category string, leftover long, carryover boolean"),
        spark.createDataFrame([("b", *r) for r in roles], ROLES),
        spark.createDataFrame([("b", cat, float(i)) for i, cat in enumerate(left)], "budget_id string, category string, sort_order double"),
        spark.createDataFrame([("b", to_budget)], "budget_id string, available long"),
    )
    got = {r["category"]: r["change"] for r in got.collect()}
    assert got == want
    assert sum(got.values()) == to_budget and "only" not in got and got["g3"] == 380


def test_cleanup_never_moves_more_than_it_drains(spark):
    balances = spark.createDataFrame(
        [("b", "src", 300, False), ("b", "a", -200, False), ("b", "c", -250, False), ("b", "d", -50, True)],
        "budget_id string, category string, leftover long, carryover boolean",
    )
    sources = spark.createDataFrame([("b", "", "src", "source", 1)], ROLES)
    order = spark.createDataFrame([("b", "a", 1.0), ("b", "c", 2.0), ("b", "d", 3.0), ("b", "src", 4.0)], "budget_id string, category string, sort_order double")
    moves = {r["category"]: r["change"] for r in month_end_cleanup(balances, sources, order).collect()}
    assert moves == {"src": -300, "a": 200, "c": 100}


def test_remainder_water_filling_matches_a_loop(spark):
    from tallyspark.operators.goals import allocate_remainder

    goals = [("b", "a", 1.0, 100.0), ("b", "c", 1.0, None), ("b", "d", 2.0, 1000.0), ("b", "e", 1.0, 50.0)]
    got = {r["category"]: r["allocated"] for r in allocate_remainder(
        spark.createDataFrame(goals, "budget_id string, category string, weight double, limit double"),
        spark.createDataFrame([("b", 1000.0)], "budget_id string, available double"),
    ).collect()}
    # Plain loop: share by weight, cap, repeat with what capped goals leave.
    left, open_ = 1000.0, {g[1]: g for g in goals}
    alloc = {g[1]: 0.0 for g in goals}
    while left > 1e-9 and open_:
        total_w = sum(g[2] for g in open_.values())
        share = {k: left * g[2] / total_w for k, g in open_.items()}
        capped = {k for k, g in open_.items() if g[3] is not None and alloc[k] + share[k] >= g[3]}
        if not capped:
            for k in open_:
                alloc[k] += share[k]
            left = 0
            break
        for k in capped:
            left -= open_[k][3] - alloc[k]
            alloc[k] = open_[k][3]
            del open_[k]
    assert sum(got.values()) == 1000
    for k, v in alloc.items():
        assert abs(got[k] - v) <= 1


def test_moves_share_caps_in_order(spark):
    from tallyspark.operators.goals import move_funds

    moves = spark.createDataFrame(
        [("b", 1, "cover", "src", "x", 500), ("b", 2, "cover", "src", "y", 500), ("b", 3, "assign", None, "z", 80),
         ("b", 4, "assign", None, "w", 80), ("b", 5, "transfer", "src", "z", 1000)],
        "budget_id string, seq int, kind string, from_category string, to_category string, amount long",
    )
    balances = spark.createDataFrame(
        [("b", "src", 300), ("b", "x", -200), ("b", "y", -250), ("b", "z", 0), ("b", "w", 0)],
        "budget_id string, category string, leftover long",
    )
    got = {r["seq"]: r["applied"] for r in move_funds(moves, balances, spark.createDataFrame([("b", 100)], "budget_id string, available long")).collect()}
    assert got == {1: 200, 2: 100, 3: 80, 4: 20, 5: 1000}


def test_remainder_reads_the_ledger_once(spark, monkeypatch):
    calls = []
    activity = budget_jobs._activity
    monkeypatch.setattr(budget_jobs, "_activity", lambda *a: calls.append(1) or activity(*a))
    budget_jobs.allocate_remainder(spark, oracle.data_dir("odd"))
    assert len(calls) == 1
