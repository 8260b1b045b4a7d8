"""Categorizer model jobs: training with quality gates, retraining, batch and
streaming categorization, personalization, backtests and sweeps."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_ws
from tallyspark.operators import evaluation as E
from tallyspark.operators import models as M
from tallyspark.operators import training as T
from tallyspark.operators.ledger import transfer_payees
from tallyspark.plans.common import load, resolved
from tallyspark.plans.training_jobs import check_retraining_rows, retraining_rows
from tallyspark.session import cut_lineage, new_output_path, shared_root, table_path, write_table
from tallyspark.streaming.changes import read_stream, stream_root

MODEL_NAME = "word-logreg"


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return T.clean_transactions(load(spark, base, "labelled_transactions"))


def _split(spark: SparkSession, base: str) -> DataFrame:
    return T.split_by_user(_clean(spark, base))


def _gate(pairs: DataFrame) -> DataFrame:
    """One row: weighted and macro F1 with the verdict."""
    return E.quality_gate(E.f1_summary(E.classification_report(pairs)))


def _save_if_passed(model: PipelineModel, verdict: DataFrame, name: str) -> DataFrame:
    """Write the metrics with the verdict, and the model only when it passed."""
    spark = verdict.sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    row = verdict.first()
    passed = bool(row and row["passed"])
    metrics = verdict.withColumns({"model": F.lit(name), "version": F.lit(version), "saved": F.lit(passed)})
    metrics.write.mode("append").parquet(f"{shared_root(spark)}/models/metrics")
    if passed:
        model.write().overwrite().save(f"{shared_root(spark)}/models/{name}/{version}")
    return metrics


def train_word_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Word and word-pair classifier trained on users outside the held-out set."""
    split = _split(spark, base)
    model = M.fit_word_model(split.where(F.col("split") == "train"))
    val = split.where(F.col("split") == "val")
    return M.predict(model, val).select(
        "transaction_id", "category", "predicted", F.col("confidence").alias("probability")
    )


def train_char_classifier(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """Class-balanced character n-gram classifier evaluated on held-out users."""
    return _char_predictions(_keyed_split(spark, base), c)


def _keyed_split(spark: SparkSession, base: str) -> DataFrame:
    # Row keys must not change between the reads of the training and the
    # validation rows, so the keyed rows are checkpointed once.
    return cut_lineage(T.training_text(_split(spark, base)).withColumn("row_key", F.monotonically_increasing_id()))


def _char_predictions(split: DataFrame, c: float) -> DataFrame:
    train = split.where(F.col("split") == "train")
    val = split.where(F.col("split") == "val")
    model, vocab = M.fit_char_model(train.select("row_key", "text", "category"), c=c)
    scored = M.predict_char(model, vocab, val.select("row_key", "text"))
    return val.select("row_key", "transaction_id", "category").join(scored, "row_key").select(
        "transaction_id", "category", "predicted", "probability"
    )


def train_and_gate_categorizer(spark: SparkSession, base: str) -> DataFrame:
    """Train the shared model, evaluate it on held-out users and save it only
    when both F1 gates pass; the metrics table records the verdict."""
    split = _split(spark, base)
    model = M.fit_word_model(split.where(F.col("split") == "train"))
    val = M.predict(model, split.where(F.col("split") == "val")).select(
        "transaction_id", "user_id", "category", "predicted", "confidence"
    )
    _save_if_passed(model, _gate(val.select(F.col("category").alias("truth"), "predicted")), MODEL_NAME)
    return val


def retrain_with_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Retrain on base rows plus reviewed corrections and re-apply the gates.

    Base rows of held-out users stay out of training; they are validation
    rows together with the retraining set's own validation split.  Nothing
    is trained on a held-out user or a validation transaction.
    """
    split = _split(spark, base)
    retrain = retraining_rows(load(spark, base, "feedback"))
    check_retraining_rows(retrain)
    payee = F.trim(F.split(F.col("feature_vector"), r" \| ").getItem(0))
    increments = retrain.where(F.col("split") == "train").select(
        "id", "transaction_id", "user_id", payee.alias("payee"), F.col("label").alias("category"), "date",
    )
    base_rows = split.where(F.col("split") == "train")
    held_out = split.where(F.col("split") == "val")
    checked = retrain.where(F.col("split") == "val").select("transaction_id").unionByName(held_out.select("transaction_id"))
    training = T.merge_training_sets(base_rows, increments).join(
        held_out.select("user_id").distinct(), "user_id", "left_anti"
    ).join(checked.distinct(), "transaction_id", "left_anti")
    model = M.fit_word_model(training)
    val_feedback = retrain.where(F.col("split") == "val").select(
        "transaction_id", payee.alias("payee"), F.col("label").alias("label")
    )
    val_base = split.where(F.col("split") == "val").select("transaction_id", "payee", F.col("category").alias("label"))
    val = M.predict(model, val_feedback.unionByName(val_base)).select("transaction_id", "label", "predicted", "confidence")
    _save_if_passed(model, _gate(val.select(F.col("label").alias("truth"), "predicted")), MODEL_NAME + "-retrained")
    return val


def _shared_model(spark: SparkSession, base: str) -> PipelineModel:
    return M.fit_word_model(_clean(spark, base))


def score_feedback_rows(spark: SparkSession, base: str) -> DataFrame:
    """Batch-score feedback with the shared model fitted on all clean rows."""
    model = _shared_model(spark, base)
    fb = load(spark, base, "feedback").where(F.col("payee").isNotNull())
    return M.predict(model, fb).select(
        "id", M.served_label(F.col("predicted")).alias("predicted"),
        F.round("confidence", 4).alias("confidence"), F.lit(MODEL_NAME).alias("model_version"),
    )


def stream_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Score feedback rows as they arrive with a model fixed before the stream.

    The file sink and its checkpoint make each row scored exactly once
    across restarts; the result is the sink's table.
    """
    model = _shared_model(spark, base)
    source = table_path(base, "feedback")
    root = stream_root(spark, "categorized", source)
    rows = read_stream(spark, source).where(F.col("payee").isNotNull())
    scored = M.predict(model, rows).select(
        "id", M.served_label(F.col("predicted")).alias("predicted"), F.round("confidence", 4).alias("confidence")
    )
    query = (
        scored.writeStream.format("parquet").option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(scored.schema).parquet(f"{root}/table")


def _history_split(spark: SparkSession, base: str) -> DataFrame:
    return M.with_payee_key(T.split_user_history(_clean(spark, base)))


def build_user_store(spark: SparkSession, base: str) -> DataFrame:
    """Per-user labelled history with sparse payee embeddings, written as a table."""
    hist = _history_split(spark, base).where(F.col("part") == "history")
    emb = M.embed_payees(hist).groupBy("payee_key").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "value"))).alias("_e")
    )
    store = hist.join(emb, "payee_key", "left").select(
        "user_id", "transaction_id", "payee_key", F.col("category").alias("label"),
        F.col("_e.bucket").alias("buckets"), F.col("_e.value").alias("values"),
    )
    store.write.mode("overwrite").parquet(new_output_path(spark, "user_store"))
    return store


def embed_payees_hashed(spark: SparkSession, base: str) -> DataFrame:
    """Hashed, unit-length embeddings of every distinct labelled payee."""
    keyed = M.with_payee_key(load(spark, base, "labelled_transactions").where(F.col("payee").isNotNull()))
    emb = M.embed_payees(keyed).groupBy("payee_key").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "value"))).alias("_e")
    )
    return keyed.select("payee", "payee_key").distinct().join(emb, "payee_key").select(
        "payee", "payee_key", F.col("_e.bucket").alias("buckets"), F.col("_e.value").alias("values")
    )


def _neighbors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    # Written once: neighbours, votes and the shared model all read it.
    hs = write_table(_history_split(spark, base), "user_history")
    history = hs.where(F.col("part") == "history").select(
        "transaction_id", "user_id", "payee_key", F.col("category").alias("label")
    )
    queries = hs.where(F.col("part") == "test").select(F.col("transaction_id").alias("query_id"), "user_id", "payee_key")
    return M.user_neighbors(queries, history), hs


def user_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Five most similar history rows of the same user for each test row."""
    return _neighbors(spark, base)[0]


def neighbor_vote(spark: SparkSession, base: str) -> DataFrame:
    """Personalized label of each test row from its neighbours."""
    return M.neighbor_vote(_neighbors(spark, base)[0])


def batch_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Shared model, overridden by the neighbour vote for users with enough
    similar history."""
    neighbors, hs = _neighbors(spark, base)
    history = hs.where(F.col("part") == "history")
    test = hs.where(F.col("part") == "test")
    model = M.fit_word_model(history)
    layer1 = M.predict(model, test).select(
        "transaction_id", "user_id", "category",
        M.served_label(F.col("predicted")).alias("_p1"), F.round("confidence", 4).alias("_c1"),
    )
    votes = M.neighbor_vote(neighbors).select(
        F.col("query_id").alias("transaction_id"), F.col("predicted").alias("_p2"), F.col("confidence").alias("_c2")
    ).dropDuplicates(["transaction_id"])
    sizes = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    t = layer1.join(votes, "transaction_id", "left").join(sizes, "user_id", "left")
    use2 = (F.coalesce("_h", F.lit(0)) >= M.MIN_HISTORY) & (F.coalesce("_c2", F.lit(0.0)) >= M.MIN_SIMILARITY)
    return t.select(
        "transaction_id", "user_id", "category",
        F.when(use2, F.col("_p2")).otherwise(F.col("_p1")).alias("predicted"),
        F.when(use2, F.col("_c2")).otherwise(F.col("_c1")).alias("confidence"),
        F.when(use2, F.lit("layer2")).otherwise(F.lit("layer1")).alias("source"),
    )


SUGGEST_MIN_CONFIDENCE = 0.5


def suggest_categories(spark: SparkSession, base: str) -> DataFrame:
    """Uncategorized ledger rows with a confident predicted category."""
    payees = load(spark, base, "payees")
    rows = resolved(spark, base).where(~F.col("is_parent") & F.col("category").isNull() & F.col("payee").isNotNull())
    rows = rows.join(transfer_payees(payees).select("budget_id", "payee"), ["budget_id", "payee"], "left_anti")
    names = payees.select("budget_id", F.col("id").alias("payee"), F.upper(trim_ws(F.col("name"))).alias("payee_name"))
    rows = rows.join(names, ["budget_id", "payee"]).where(F.col("payee_name").isNotNull() & (F.col("payee_name") != ""))
    scored = M.predict(_shared_model(spark, base), rows, payee="payee_name")
    return scored.where(F.col("confidence") >= SUGGEST_MIN_CONFIDENCE).select(
        "budget_id", "id", M.served_label(F.col("predicted")).alias("suggested"), "confidence"
    )


def backtest_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit the word model per expanding monthly fold and report its F1."""
    # Written once: every fold reads the rows several times.
    folds = T.expanding_folds(write_table(_clean(spark, base).select("payee", "category", "date"), "backtest_rows"))
    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    rows = []
    for k in fold_ids:
        f = folds.where(F.col("fold") == k)
        train = f.where(F.col("part") == "train")
        test = f.where(F.col("part") == "test").join(train.select("category").distinct(), "category", "left_semi")
        model = M.fit_word_model(train)
        pairs = M.predict(model, test).select(F.col("category").alias("truth"), "predicted")
        summary = _gate(pairs).first()
        rows.append((k, train.count(), test.count(), summary["weighted_f1"] if summary else None,
                     summary["macro_f1"] if summary else None, bool(summary["passed"]) if summary else False))
    schema = "fold int, train_rows bigint, test_rows bigint, weighted_f1 double, macro_f1 double, passed boolean"
    return spark.createDataFrame(rows, schema)


SWEEP_C = [1.0, 10.0]


def sweep_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Weighted and macro F1 of the character model for each C."""
    results = []
    split = _keyed_split(spark, base)
    for c in SWEEP_C:
        pairs = _char_predictions(split, c).select(F.col("category").alias("truth"), "predicted")
        s = E.f1_summary(E.classification_report(pairs)).first()
        results.append((c, s["weighted_f1"], s["macro_f1"]))
    best = max(results, key=lambda r: (r[1], -r[0]))
    rows = [(c, w, m, c == best[0]) for c, w, m in results]
    return spark.createDataFrame(rows, "c double, weighted_f1 double, macro_f1 double, best boolean")


def stream_personalize(spark: SparkSession, base: str) -> DataFrame:
    """Per-user predictions of arriving feedback rows, each prediction added
    to the user's history for the rows after it."""
    from tallyspark.streaming.personalize import personalize

    history = _history_split(spark, base).where(F.col("part") == "history").select(
        "user_id", "payee_key", F.col("category").alias("label")
    )
    return personalize(spark, table_path(base, "feedback"), history)


def user_custom_categories(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the sorted distinct labels they gave in feedback that are
    not among the shared categories."""
    fb = load(spark, base, "feedback").select("user_id", trim_ws(F.col("final_label")).alias("label"))
    custom = fb.where(F.col("label").isNotNull() & (F.col("label") != "") & ~F.col("label").isin(*T.CATEGORIES))
    return custom.groupBy("user_id").agg(F.array_sort(F.collect_set("label")).alias("categories"))


ML_GROUP = "ML Predictions"


def accept_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Accept every confident suggestion: map its label to the budget's
    category of that name (ignoring case), create the missing ones in one
    group, and emit the reviewed feedback row of each acceptance."""
    from tallyspark.operators.imports import derived_id

    suggestions = suggest_categories(spark, base)
    cats = load(spark, base, "categories").where(~F.coalesce("tombstone", F.lit(False))).select(
        "budget_id", F.lower(trim_ws(F.col("name"))).alias("_key"), F.col("id").alias("_cat")
    ).groupBy("budget_id", "_key").agg(F.min("_cat").alias("_cat"))
    rows = resolved(spark, base).select("budget_id", "id", "account", "payee", "amount", "date")
    t = suggestions.withColumn("_key", F.lower(F.col("suggested"))).join(cats, ["budget_id", "_key"], "left").join(
        rows, ["budget_id", "id"]
    )
    created = F.col("_cat").isNull()
    return t.select(
        "budget_id", "id",
        F.coalesce("_cat", derived_id("cat-ml-", F.col("budget_id"), F.col("_key"))).alias("category_id"),
        created.alias("created_category"),
        F.when(created, F.lit(ML_GROUP)).alias("created_group"),
        F.col("account").alias("user_id"), "payee", "amount", "date",
        F.col("suggested").alias("original_prediction"), F.col("confidence").alias("original_confidence"),
        F.lit("layer1").alias("source"), F.col("suggested").alias("final_label"), F.lit(True).alias("reviewed_by_user"),
    )
