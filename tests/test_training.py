"""Seeded splits, household sampling and matching, and the categorizer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import evaluation as E
from tallyspark.operators import models as M
from tallyspark.operators import training as T
from tallyspark.plans import model_jobs, training_jobs

import oracle


def test_split_by_user_holds_out_exact_whole_users(spark):
    base = oracle.data_dir("sf0.01")
    split = training_jobs.split_by_user(spark, base)
    users = split.select("user_id").distinct().count()
    val_users = split.where(F.col("split") == "val").select("user_id").distinct()
    assert val_users.count() == users * 2 // 10
    mixed = split.groupBy("user_id").agg(F.count_distinct("split").alias("n")).where(F.col("n") > 1)
    assert mixed.count() == 0
    again = training_jobs.split_by_user(spark, base).where(F.col("split") == "val").select("user_id").distinct()
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in val_users.collect())


def test_sample_households_is_exact_and_numbered(spark):
    base = oracle.data_dir("odd")
    sample = training_jobs.sample_households(spark, base).collect()
    households = spark.read.parquet(f"{base}/survey_households.parquet")
    eligible = T.positive_households(households).where(F.col("survey") == "interview").select("newid").distinct().count()
    n = min(500, eligible)
    assert len(sample) == n
    assert len({r["newid"] for r in sample}) == n
    assert sorted(r["user_id"] for r in sample) == [f"user_{i:04d}" for i in range(1, n + 1)]


def test_household_donors_come_from_the_chosen_cell(spark):
    base = oracle.data_dir("odd")
    households = spark.read.parquet(f"{base}/survey_households.parquet")
    h = T.household_cells(T.positive_households(households)).collect()
    cells = {r["newid"]: (r["kids"], r["q"], r["bls_urbn"]) for r in h}
    diary = [cells[r["newid"]] for r in h if r["survey"] == "diary"]
    offsets = [0, 1, -1, 2, -2]
    matches = training_jobs.match_households(spark, base).collect()
    assert len(matches) == len([r for r in h if r["survey"] == "interview"])
    for m in matches:
        kids, q, urbn = cells[m["newid"]]
        donor = cells[m["diary_newid"]]
        expected = next((i for i, d in enumerate(offsets) if (kids, q + d, urbn) in diary), 5)
        assert m["relaxation"] == expected
        if expected < 5:
            assert donor == (kids, q + offsets[expected], urbn)
        else:
            assert donor[0] == kids


def test_neighbor_vote_tie_goes_to_the_best_neighbour(spark):
    rows = [
        ("q", "u", "n1", "B", 0.9, 1), ("q", "u", "n2", "A", 0.8, 2),
        ("q", "u", "n3", "A", 0.7, 3), ("q", "u", "n4", "B", 0.6, 4), ("q", "u", "n5", "C", 0.5, 5),
    ]
    df = spark.createDataFrame(rows, "query_id string, user_id string, neighbor_id string, label string, similarity double, rank int")
    vote = M.neighbor_vote(df).first()
    assert (vote["predicted"], vote["votes"], vote["confidence"]) == ("B", 2, 0.9)
    rows[0] = ("q", "u", "n1", "D", 0.95, 1)
    vote = M.neighbor_vote(spark.createDataFrame(rows, df.schema)).first()
    assert (vote["predicted"], vote["confidence"]) == ("A", 0.95)


def test_embeddings_have_unit_length(spark):
    df = spark.createDataFrame([("ORBIT ARCADE",), ("LANTERN BARBER",), ("",)], "payee_key string")
    norms = M.embed_payees(df).groupBy("payee_key").agg(F.sum(F.col("value") * F.col("value")).alias("n")).collect()
    assert len(norms) == 2
    assert all(abs(r["n"] - 1.0) < 1e-9 for r in norms)


def test_word_classifier_clears_the_gates(spark):
    predictions = model_jobs.train_word_classifier(spark, oracle.data_dir("sf0.01"))
    summary = E.quality_gate(E.f1_summary(E.classification_report(
        predictions.select(F.col("category").alias("truth"), "predicted")
    ))).first()
    assert summary["weighted_f1"] >= 0.75
    assert summary["macro_f1"] >= 0.55


def _purchases(spark):
    shops = [("CORNER CAFE", "Dining Out"), ("CITY BUS", "Transport"), ("GREEN GROCER", "Groceries")]
    return spark.createDataFrame(
        [(i, *shops[i % 3]) for i in range(300)], "row_key long, payee string, category string"
    ).withColumn("text", F.lower("payee"))


@pytest.mark.parametrize("fit", [M.fit_word_model, M.fit_char_model])
def test_equal_purchases_train_as_one_weighted_row(spark, monkeypatch, fit):
    seen = []

    class Counted(M.LogisticRegression):
        def fit(self, data, params=None):
            seen.append((data.count(), data.agg(F.sum(self.getWeightCol())).first()[0]))
            return super().fit(data, params)

    monkeypatch.setattr(M, "LogisticRegression", Counted)
    rows = _purchases(spark)
    model = fit(rows)
    assert [n for n, _ in seen] == [3] and abs(seen[0][1] - 300) < 1e-6
    scored = M.predict(model, rows) if fit is M.fit_word_model else rows.join(M.predict_char(*model, rows), "row_key")
    assert scored.where(F.col("predicted") == F.col("category")).count() == 300


def test_sweep_prepares_the_rows_once(spark, monkeypatch):
    calls = []
    prepare = model_jobs._split
    monkeypatch.setattr(model_jobs, "_split", lambda *a: calls.append(1) or prepare(*a))
    model_jobs.sweep_classifier(spark, oracle.data_dir("sf0.001"))
    assert len(calls) == 1


def test_folds_and_neighbours_read_prepared_rows(spark, monkeypatch):
    base = oracle.data_dir("sf0.001")
    _, history = model_jobs._neighbors(spark, base)
    assert not [f for f in history.inputFiles() if base in f]

    def stop(train):
        assert not [f for f in train.inputFiles() if base in f]
        raise InterruptedError

    monkeypatch.setattr(M, "fit_word_model", stop)
    with pytest.raises(InterruptedError):
        model_jobs.backtest_classifier(spark, base)
