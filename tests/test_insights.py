"""Insight operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators.insights import money_flow, replica_divergence
from tallyspark.operators.recurring import discover_recurring

LOG = "timestamp string, budget_id string, dataset string, row_id string, column_name string, value string"


def test_replica_divergence_finds_first_differing_minute(spark):
    common = [
        ("2024-01-01T10:00:01.000Z-0000-aa", "b", "transactions", "r1", "amount", "N:1"),
        ("2024-01-01T10:05:00.000Z-0000-aa", "b", "transactions", "r1", "notes", "S:x"),
    ]
    extra = [
        ("2024-01-01T10:07:30.000Z-0000-bb", "b", "transactions", "r2", "amount", "N:5"),
        ("2024-01-01T11:00:00.000Z-0000-bb", "b", "transactions", "r2", "notes", "0:"),
    ]
    a = spark.createDataFrame(common + common[:1], LOG)  # a repeated delivery changes nothing
    b = spark.createDataFrame(common + extra, LOG)
    got = replica_divergence(a, b).orderBy("timestamp").collect()
    assert [(r["diverged_minute"], r["held_by"], r["timestamp"], r["value"]) for r in got] == [
        ("2024-01-01T10:07", "b", extra[0][0], "N:5"), ("2024-01-01T10:07", "b", extra[1][0], "0:"),
    ]
    assert replica_divergence(a, a).count() == 0


def test_money_flow_layers_balance(spark):
    spend = spark.createDataFrame(
        [("b", f"c{i}", -100 * (i + 1)) for i in range(20)] + [("b", "c0", 50)], "budget_id string, category string, amount long"
    )
    cats = spark.createDataFrame(
        [(f"c{i}", "b", f"Cat {i}", f"g{i % 3}", f"Group {i % 3}") for i in range(20)],
        "id string, budget_id string, name string, group_id string, group_name string",
    )
    edges = money_flow(spend, cats, top_n=15).collect()
    layer1 = sum(e["value"] for e in edges if e["layer"] == 1)
    layer2 = sum(e["value"] for e in edges if e["layer"] == 2)
    assert layer1 == layer2 == sum(100 * (i + 1) for i in range(20)) - 50
    leaves = [e["target"] for e in edges if e["layer"] == 2]
    assert len([x for x in leaves if x != "Other"]) >= 15


def test_weekly_payments_are_discovered(spark):
    start = dt.date(2024, 1, 1)
    rows = [("b", "p", f"t{i}", start + dt.timedelta(days=7 * i + (i % 2)), -1000 - i) for i in range(6)]
    rows += [("b", "q", "u1", start, -50), ("b", "q", "u2", start + dt.timedelta(days=40), -50)]
    found = discover_recurring(spark.createDataFrame(rows, "budget_id string, payee string, id string, date date, amount long")).collect()
    assert [(r["payee"], r["pattern"], r["occurrences"]) for r in found] == [("p", "weekly", 6)]


def test_every_pattern_is_found_among_other_purchases(spark):
    months = [dt.date(2024, m, 1) for m in range(3, 9)]

    def nth(first, weekday, n):
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))

    series = {
        "weekly": [dt.date(2024, 3, 5) + dt.timedelta(days=7 * i) for i in range(12)],
        "fortnightly": [dt.date(2024, 3, 5) + dt.timedelta(days=14 * i) for i in range(10)],
        "monthly": [m.replace(day=14) for m in months],
        "month_end": [m - dt.timedelta(days=1) for m in months],
        "first_and_third_weekday": [nth(m, 4, n) for m in months for n in (1, 3)],
        "second_and_fourth_weekday": [nth(m, 2, n) for m in months for n in (2, 4)],
    }
    rows = [("b", name, f"{name}{i}", day, -5000 - 10 * i) for name, days in series.items() for i, day in enumerate(days)]
    # Other purchases at the same payee, of ever growing amounts.
    rows += [("b", name, f"x{name}{i}", days[0] + dt.timedelta(days=5 * i), -100 * 2**i) for name, days in series.items() for i in range(12)]
    found = discover_recurring(spark.createDataFrame(rows, "budget_id string, payee string, id string, date date, amount long")).collect()
    assert {r.payee: r.pattern for r in found} == {name: name for name in series}
    assert {r.payee: (r.first_date, r.last_date) for r in found} == {name: (days[0], days[-1]) for name, days in series.items()}
