"""Ledger arithmetic against plain loops: FIFO age of money, ranks, medians."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from tallyspark.operators.ranking import exact_median, floor_fraction, global_rank
from tallyspark.operators.registers import flatten_redirects
from tallyspark.operators.reports import age_of_money
from tallyspark.plans.ledger_jobs import write_budget_csv

D = dt.date


def _ages(spark, rows):
    df = spark.createDataFrame(rows, "budget_id string, id string, date date, amount long")
    return {r["id"]: r["age_days"] for r in age_of_money(df).collect()}


def test_age_of_money_examples(spark):
    assert _ages(spark, [("b", "i1", D(2024, 1, 1), 1000), ("b", "e1", D(2024, 1, 15), -500)]) == {"e1": 14}
    rows = [("b", "i1", D(2024, 1, 1), 200), ("b", "i2", D(2024, 1, 15), 300), ("b", "e1", D(2024, 2, 1), -400)]
    assert _ages(spark, rows) == {"e1": 17}


def _fifo(rows):
    out = {}
    for b in {r[0] for r in rows}:
        inc = sorted((r for r in rows if r[0] == b and r[3] > 0), key=lambda r: (r[2], r[1]))
        exp = sorted((r for r in rows if r[0] == b and r[3] < 0), key=lambda r: (r[2], r[1]))
        queue = [[r[2], r[3]] for r in inc]
        qi = 0
        for e in exp:
            if qi >= len(queue):
                continue
            need, last = -e[3], None
            while need > 0 and qi < len(queue):
                take = min(need, queue[qi][1])
                queue[qi][1] -= take
                need -= take
                last = queue[qi][0]
                if queue[qi][1] == 0:
                    qi += 1
            out[e[1]] = max(0, (e[2] - last).days)
    return out


def test_age_of_money_matches_a_plain_queue(spark):
    rnd = random.Random(7)
    rows = []
    for b in ("b1", "b2"):
        for i in range(120):
            amount = rnd.choice([1, -1]) * rnd.randint(1, 50000)
            rows.append((b, f"{b}-{i:03d}", D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 300)), amount))
    assert _ages(spark, rows) == _fifo(rows)


def test_global_rank_equals_sorted_positions(spark):
    rnd = random.Random(3)
    vals = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(vals, "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("v"), F.col("id")]).collect()}
    expect = {row[0]: pos + 1 for pos, row in enumerate(sorted(vals, key=lambda x: (x[1], x[0])))}
    assert got == expect


def test_exact_median(spark):
    for n in (1, 2, 7, 10):
        vals = [float(x * x % 17) for x in range(n)] + [None]
        df = spark.createDataFrame([(v,) for v in vals], "v double")
        assert exact_median(df, "v").first()["median"] == statistics.median([v for v in vals if v is not None])


def test_floor_fraction_is_exact(spark):
    df = spark.createDataFrame([(70,), (10,), (3,)], "n long")
    assert [r[0] for r in df.select(floor_fraction(F.col("n"), 0.7)).collect()] == [49, 7, 2]


def test_global_rank_with_columns_outside_the_order(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), F.col("id").cast("int") % 90).alias("extra"))
    ranks = global_rank(rows, [F.col("key")], "r")
    assert ranks.agg(F.count_distinct("r"), F.min("r"), F.max("r")).first() == (60_000, 1, 60_000)


def test_long_redirect_chains_reach_their_end(spark):
    rows = [("b", f"p{i}", f"p{min(i + 1, 70)}") for i in range(71)]
    out = flatten_redirects(spark.createDataFrame(rows, "budget_id string, id string, target_id string"), "payee").collect()
    assert len(out) == 71 and {r["final_target"] for r in out} == {"p70"}


def test_a_budget_is_exported_by_one_task(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).select(F.concat(F.lit("b"), F.col("id") % 5).alias("budget_id"), F.col("id").alias("n"))
    write_budget_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("budget_id=*/*.csv"))) == 5
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 4000


def test_ranks_are_exact_after_one_shuffle(spark):
    rows = spark.range(0, 5000, 1, 8).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_rank(rows, [F.col("v").desc()], "r")
    assert ranked.where(F.col("r") != 5000 - F.col("v")).count() == 0 and ranked.count() == 5000
    assert "row_number" not in ranked._jdf.queryExecution().toString()
