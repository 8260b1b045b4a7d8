"""Evaluation and monitoring of served predictions: F1 reports and drift.

Everything here aggregates predictions to one row per label (or per label
and group) before any further step, so the per-label arithmetic runs on a
handful of rows whatever the volume of predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.amounts import amount_bin
from tallyspark.functions.text import trim_ws

EPS = 1e-10
ALERT_JSD = 0.15
WARN_NEW_PAYEES = 0.3
WARN_LOW_CONFIDENCE = 0.2
LOW_CONFIDENCE = 0.3
MIN_LIVE_ROWS = 10
GATE_WEIGHTED_F1 = 0.75
GATE_MACRO_F1 = 0.55


def safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classification_report(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per label: precision, recall, F1 and support.

    ``pairs`` has ``truth`` and ``predicted`` (plus optional group keys).
    Labels occurring as truth or prediction each get a row; a division by
    zero gives 0.
    """
    keys = keys or []
    truth = pairs.groupBy(*keys, F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("truth") == F.col("predicted")).alias("_tp")
    )
    pred = pairs.groupBy(*keys, F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("_pred"))
    t = truth.join(pred, [*keys, "label"], "full_outer").select(
        *keys, "label",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("_tp", F.lit(0)).alias("_tp"),
        F.coalesce("_pred", F.lit(0)).alias("_pred"),
    )
    p = safe_div(F.col("_tp"), F.col("_pred"))
    r = safe_div(F.col("_tp"), F.col("support"))
    t = t.withColumns({"precision": p, "recall": r})
    f1 = safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return t.select(*keys, "label", "precision", "recall", f1.alias("f1"), F.col("support").cast("bigint"))


def f1_summary(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Weighted F1 (by support) and macro F1 over labels occurring as truth."""
    keys = keys or []
    occ = report.where(F.col("support") > 0)
    return occ.groupBy(*keys).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
    )


def quality_gate(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "passed", (F.col("weighted_f1") >= GATE_WEIGHTED_F1) & (F.col("macro_f1") >= GATE_MACRO_F1)
    )


def reviewed_pairs(feedback: DataFrame) -> DataFrame:
    """Reviewed feedback with both labels: trimmed final label is the truth."""
    return feedback.where(
        F.coalesce(F.col("reviewed_by_user"), F.lit(False))
        & F.col("final_label").isNotNull() & F.col("original_prediction").isNotNull()
    ).withColumns({"truth": trim_ws(F.col("final_label")), "predicted": F.col("original_prediction")})


def shares(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Share of each value of ``value`` within each group of ``keys``, as
    ``(keys, _key, name)``."""
    counts = df.groupBy(*keys, value.alias("_key")).agg(F.count(F.lit(1)).alias("_c"))
    if keys:
        totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_t"))
        return counts.join(totals, keys).select(*keys, "_key", (F.col("_c") / F.col("_t")).alias(name))
    total = counts.agg(F.sum("_c")).scalar()
    return counts.select("_key", (F.col("_c") / total).alias(name))


def _kl_term(x: Column, other: Column) -> Column:
    """One key's term of KL(x || m) with m the mean of x and other."""
    m = (x + other) / 2
    return F.when(x > 0, x * F.log((x + EPS) / (m + EPS))).otherwise(F.lit(0.0))


def jensen_shannon(baseline: DataFrame, live: DataFrame, keys: list[str]) -> DataFrame:
    """JSD (natural log, capped at 1, 4 decimals) between the baseline shares
    ``p`` (one distribution) and the live shares ``q`` of each group.

    A baseline key missing from a group's live shares contributes
    ``KL term(p, 0)``; that part is a constant over all baseline keys, so each
    group only sums corrections over its own live keys.  No group is ever
    paired with the whole baseline.
    """
    p, q = F.coalesce(F.col("p"), F.lit(0.0)), F.col("q")
    absent = baseline.agg(F.sum(_kl_term(F.col("p"), F.lit(0.0)))).scalar()
    j = live.join(baseline, "_key", "left")
    contrib = 0.5 * (_kl_term(p, q) - _kl_term(p, F.lit(0.0))) + 0.5 * _kl_term(q, p)
    agg = j.groupBy(*keys).agg(F.sum(contrib).alias("_c"))
    jsd = agg.select(*keys, (F.col("_c") + 0.5 * F.coalesce(absent, F.lit(0.0))).alias("_jsd"))
    return jsd.select(*keys, F.round(F.least(F.col("_jsd"), F.lit(1.0)), 4).alias("jsd"))


def drift(baseline: DataFrame, live: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Label and amount divergence, new payees and data quality of live
    predictions against the training baseline, per group of ``keys``.

    ``baseline`` has ``category``, ``amount_usd`` and ``payee``; ``live``
    has ``original_prediction``, ``amount`` (cents), ``payee`` and
    ``original_confidence``.  Groups with fewer than 10 live rows are left
    out.
    """
    keys = keys or []
    unknown = F.lit("Unknown")
    b_cat = shares(baseline, [], F.coalesce(F.col("category"), unknown), "p")
    l_cat = shares(live, keys, F.coalesce(F.col("original_prediction"), unknown), "q")
    b_amt = shares(baseline, [], amount_bin(F.col("amount_usd")), "p")
    l_amt = shares(live, keys, amount_bin(F.col("amount").cast("double") / 100), "q")
    cat = jensen_shannon(b_cat, l_cat, keys).withColumnRenamed("jsd", "category_jsd")
    amt = jensen_shannon(b_amt, l_amt, keys).withColumnRenamed("jsd", "amount_jsd")

    key = F.upper(trim_ws(F.col("payee")))
    known = baseline.select(key.alias("_p")).where(F.col("_p").isNotNull() & (F.col("_p") != "")).distinct()
    live_p = live.select(*keys, key.alias("_p")).where(F.col("_p").isNotNull() & (F.col("_p") != "")).distinct()
    new = live_p.join(known.withColumn("_known", F.lit(True)), "_p", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_known").isNull()).alias("_new")
    ).select(*keys, F.round(safe_div(F.col("_new"), F.col("_n")), 4).alias("new_payee_ratio"))

    c = F.col("original_confidence")
    quality = live.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.count_if(F.col("payee").isNull() | (F.col("payee") == "")).alias("missing_payee"),
        F.count_if(F.col("amount").isNull() | (F.col("amount") == 0)).alias("missing_amount"),
        F.count_if(c.isNotNull() & (c != 0) & (c < LOW_CONFIDENCE)).alias("low_confidence"),
    ).where(F.col("live_rows") >= MIN_LIVE_ROWS)
    if keys:
        out = quality.join(cat, keys, "left").join(amt, keys, "left").join(new, keys, "left")
    else:
        out = quality.withColumns({
            "category_jsd": cat.select("category_jsd").scalar(),
            "amount_jsd": amt.select("amount_jsd").scalar(),
            "new_payee_ratio": new.select("new_payee_ratio").scalar(),
        })
    out = out.withColumn("new_payee_ratio", F.coalesce("new_payee_ratio", F.lit(0.0)))
    status = (
        F.when((F.col("category_jsd") > ALERT_JSD) | (F.col("amount_jsd") > ALERT_JSD), F.lit("ALERT"))
        .when(
            (F.col("new_payee_ratio") > WARN_NEW_PAYEES)
            | (F.col("low_confidence") / F.col("live_rows") > WARN_LOW_CONFIDENCE),
            F.lit("WARNING"),
        )
        .otherwise(F.lit("OK"))
    )
    return out.withColumn("status", status)
