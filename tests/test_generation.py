"""Splitting survey totals into purchases keeps the sums and the sizes seen in labelled rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tallyspark.operators.generation import disaggregate, purchase_sizes


def test_purchases_add_up_and_keep_their_bounds(spark):
    # Made-up purchases and household totals, including a tiny one, a huge one and a zero.
    labelled = [("Groceries", float(a)) for a in range(10, 110)] + [("Streaming", 12.0), ("Streaming", 15.0), (None, 3.0)]
    sizes = purchase_sizes(spark.createDataFrame(labelled, "category string, amount_usd double"))
    largest = {r["category"]: r["largest"] for r in sizes.collect()}
    totals = [("h1", "Groceries", 1200.0), ("h2", "Groceries", 0.01), ("h3", "Streaming", 100000.0),
              ("h4", "Groceries", 0.0), ("h5", "Unlisted", 250.0)]
    df = spark.createDataFrame(totals, "newid string, category string, spend_usd double")
    parts = defaultdict(list)
    for r in disaggregate(df, sizes).collect():
        parts[(r["newid"], r["category"])].append(r["amount_usd"])
    assert ("h4", "Groceries") not in parts
    for newid, category, total in totals:
        if total > 0:
            amounts = parts[(newid, category)]
            assert sum(amounts) == pytest.approx(total)
            assert all(0 < a <= largest.get(category, largest[None]) + 0.01 for a in amounts)
