"""Published ledger changes, requested merges, repairs and imported payees."""

from __future__ import annotations

import oracle
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import fold_text
from tallyspark.operators import merges as M
from tallyspark.operators import registers as R
from tallyspark.plans.common import load


def test_chains_and_circles_of_merges(spark):
    steps = spark.createDataFrame(
        [("payee", "b", s, t) for s, t in ["ab", "bc", "cd", "xy", "yz", "zy", "ox"]], "kind string, budget_id string, source string, to string"
    )
    got = {r.source: r.to for r in M.final_targets(steps).collect()}
    assert got == {"a": "d", "b": "d", "c": "d", "x": "y", "o": "y"}


def test_merges_reach_rules_and_budgets(spark):
    merged = spark.createDataFrame([("category", "b", "c1", "c9")], "kind string, budget_id string, source string, to string")
    part = "array<struct<field:string,op:string,value:string,options:string>>"
    rules = spark.createDataFrame(
        [("r", "b", [("category", "oneOf", '["c1","c12"]', None), ("notes", "is", '"c1"', None)], None)],
        f"id string, budget_id string, conditions {part}, actions {part}",
    )
    row = M.rules_with_merges(rules, merged).first()
    assert [c.value for c in row.conditions] == ['["c9","c12"]', '"c1"'] and row.actions is None
    months = spark.sql(
        "select * from values ('1','b',date'2024-01-01','c1',5L), ('2','b',date'2024-01-01','c9',7L), "
        "('3','b',date'2024-02-01','c1',4L) as t(id, budget_id, month, category, amount)"
    )
    categories = spark.sql("select * from values ('c1','b',false), ('c9','b',null) as t(id, budget_id, is_income)")
    got = {(r.category, r.month.month): r.amount for r in M.budgets_with_merges(months, merged, categories).collect()}
    assert got == {("c1", 1): 5, ("c9", 1): 12, ("c1", 2): 4, ("c9", 2): 4}


def test_folding_drops_marks_of_every_script(spark):
    got = spark.createDataFrame([("がぎ Ễ й Ά",)], "name string").select(fold_text(F.col("name"))).first()[0]
    assert got == "かき e и α"


def test_repaired_ledger_keeps_every_row(spark):
    base = oracle.data_dir("odd")
    ledger = load(spark, base, "ledger_transactions")
    repaired, _ = R.repair_ledger(ledger, load(spark, base, "accounts"))
    ids = ["budget_id", "id"]
    assert not repaired.select(ids).distinct().exceptAll(ledger.select(ids).distinct()).count()
    assert not ledger.select(ids).distinct().exceptAll(repaired.select(ids).distinct()).count()
