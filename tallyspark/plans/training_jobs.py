"""Categorizer data jobs: training sets, features, splits, survey households,
and the evaluation and drift reports over served predictions."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.amounts import amount_bin
from tallyspark.functions.dates import as_instant
from tallyspark.functions import text as TX
from tallyspark.functions.text import trim_ws
from tallyspark.operators import evaluation as E
from tallyspark.operators import training as T
from tallyspark.operators.ranking import exact_median
from tallyspark.plans.common import load
from tallyspark.session import new_output_path, shared_root

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """A dataset failed a quality gate; nothing was written."""


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return T.clean_transactions(load(spark, base, "labelled_transactions"))


# Reference SQL helpers: trimming and the two payee keys.
TEXT_MACROS = r"""
CREATE OR REPLACE MACRO trim_ws(s) AS regexp_replace(s, '^\s+|\s+$', '', 'g');
CREATE OR REPLACE MACRO norm_train(s) AS trim_ws(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  trim_ws(upper(s)), '#\s*\d+', '', 'g'), '\*\S+', '', 'g'), '\s\d+$', ''), '\s+', ' ', 'g'));
CREATE OR REPLACE MACRO norm_serve(s) AS trim_ws(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  trim_ws(upper(s)), '#\d+', ' ', 'g'), '\*[\pL\pN_]+', ' ', 'g'), '\d{4,}', ' ', 'g'), '\s{2,}', ' ', 'g'));
CREATE OR REPLACE MACRO amount_bin(d) AS CASE WHEN abs(coalesce(d, 0)) < 20 THEN 'low'
  WHEN abs(coalesce(d, 0)) < 50 THEN 'medium_low' WHEN abs(coalesce(d, 0)) < 150 THEN 'medium'
  WHEN abs(coalesce(d, 0)) < 500 THEN 'medium_high' ELSE 'high' END;
"""

CLEAN_CTE = r"""
usable AS (
  SELECT * FROM labelled_transactions
  WHERE amount_usd > 0 AND amount_usd <= 5000 AND payee IS NOT NULL AND category IS NOT NULL AND date IS NOT NULL
),
clean AS (
  SELECT u.* FROM usable u
  WHERE u.user_id IN (SELECT user_id FROM usable GROUP BY user_id HAVING count(*) >= 10)
)
"""


def clean_training_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base).select(*T.LABELLED_COLUMNS)


CLEAN_TRAINING_TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + "SELECT * FROM clean"


def _increments(feedback: DataFrame) -> DataFrame:
    return feedback.where(F.coalesce("reviewed_by_user", F.lit(False)) & F.col("final_label").isNotNull()).select(
        "id", "transaction_id", "user_id", "payee", F.col("final_label").alias("category"), "date"
    )


def merge_training_sets(spark: SparkSession, base: str) -> DataFrame:
    return T.merge_training_sets(load(spark, base, "labelled_transactions"), _increments(load(spark, base, "feedback")))


MERGE_TRAINING_SETS_SQL = r"""
WITH allrows AS (
  SELECT transaction_id, user_id, payee, category, date, 0 AS src, NULL::BIGINT AS fid, 'base' AS origin
  FROM labelled_transactions
  UNION ALL
  SELECT transaction_id, user_id, payee, final_label, date, 1, id, 'feedback' FROM feedback
  WHERE coalesce(reviewed_by_user, false) AND final_label IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY src, fid) AS r FROM allrows
)
SELECT transaction_id, user_id, payee, category, date, origin FROM ranked
WHERE transaction_id IS NULL OR r = 1
"""

# Survey spend columns and the categories they sum into.
INTERVIEW_COLUMNS = {
    "elctrccq": "Utilities", "telephcq": "Phone & Internet", "gasmocq": "Transport",
    "healthcq": "Healthcare", "entertcq": "Entertainment", "apparcq": "Clothing",
}
DIARY_COLUMNS = {"foodhome": "Groceries", "foodaway": "Dining Out"}
# Diary amounts are weekly; a quarter has 13 weeks.
DIARY_WEEKS = 13.0


def survey_category_spend(spark: SparkSession, base: str) -> DataFrame:
    return T.survey_category_spend(load(spark, base, "survey_households"), INTERVIEW_COLUMNS, DIARY_COLUMNS, DIARY_WEEKS)


SURVEY_CATEGORY_SPEND_SQL = r"""
WITH h AS (
  SELECT DISTINCT * FROM survey_households
),
k AS (
  SELECT * FROM h WHERE (survey = 'interview' AND totexpcq > 0) OR (survey = 'diary' AND foodtot > 0)
),
v AS (
  SELECT newid, survey, 'Utilities' AS category, coalesce(elctrccq, 0) AS s FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Phone & Internet', coalesce(telephcq, 0) FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Transport', coalesce(gasmocq, 0) FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Healthcare', coalesce(healthcq, 0) FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Entertainment', coalesce(entertcq, 0) FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Clothing', coalesce(apparcq, 0) FROM k WHERE survey = 'interview'
  UNION ALL SELECT newid, survey, 'Groceries', coalesce(foodhome, 0) * 13 FROM k WHERE survey = 'diary'
  UNION ALL SELECT newid, survey, 'Dining Out', coalesce(foodaway, 0) * 13 FROM k WHERE survey = 'diary'
)
SELECT newid, survey, category, sum(s) AS spend_usd FROM v GROUP BY ALL HAVING sum(s) > 0
"""


def normalize_payee_training(spark: SparkSession, base: str) -> DataFrame:
    payees = load(spark, base, "labelled_transactions").where(F.col("payee").isNotNull()).select("payee").distinct()
    return payees.select("payee", TX.normalize_payee_training(F.col("payee")).alias("payee_key"))


NORMALIZE_PAYEE_TRAINING_SQL = TEXT_MACROS + r"""
SELECT DISTINCT payee, norm_train(payee) AS payee_key FROM labelled_transactions WHERE payee IS NOT NULL
"""


def normalize_payee_serving(spark: SparkSession, base: str) -> DataFrame:
    payees = (
        load(spark, base, "labelled_transactions").select("payee")
        .unionByName(load(spark, base, "feedback").select("payee"))
        .where(F.col("payee").isNotNull())
        .distinct()
    )
    return payees.select("payee", TX.normalize_payee_serving(F.col("payee")).alias("payee_key"))


NORMALIZE_PAYEE_SERVING_SQL = TEXT_MACROS + r"""
SELECT payee, norm_serve(payee) AS payee_key FROM (
  SELECT payee FROM labelled_transactions UNION SELECT payee FROM feedback
) WHERE payee IS NOT NULL
"""


def transaction_features(spark: SparkSession, base: str) -> DataFrame:
    rows = load(spark, base, "labelled_transactions").where(F.col("payee").isNotNull() & F.col("date").isNotNull())
    return T.transaction_features(rows).select("transaction_id", "weekday", "amount_bin", "text")


TRANSACTION_FEATURES_SQL = TEXT_MACROS + r"""
SELECT transaction_id, dayname(date) AS weekday, amount_bin(amount_usd) AS amount_bin,
  norm_serve(payee) || ' | amount:' || amount_bin(amount_usd) || ' | day:' || dayname(date) AS text
FROM labelled_transactions WHERE payee IS NOT NULL AND date IS NOT NULL
"""


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    df = load(spark, base, "labelled_transactions")
    figures = {
        "rows": df.agg(F.count(F.lit(1))),
        "users": df.agg(F.count_distinct("user_id")),
        "interview_rows": df.agg(F.count_if(F.col("survey_source") == "interview")),
        "diary_rows": df.agg(F.count_if(F.col("survey_source") == "diary")),
        "max_amount": df.agg(F.max("amount_usd")),
        "median_amount": exact_median(df, "amount_usd"),
    }
    cats = df.groupBy(F.coalesce("category", F.lit("Unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("cat_rows")
    )
    t = cats.withColumns({name: agg.scalar() for name, agg in figures.items()})
    share = F.col("cat_rows") / F.col("rows")
    warning = F.when(share > 0.25, F.lit("dominant")).when(F.col("cat_rows") < 10, F.lit("rare"))
    return t.select(
        "category", "cat_rows", share.alias("share"), warning.alias("warning"), "rows", "users",
        "interview_rows", "diary_rows", "max_amount", "median_amount",
    )


DATASET_PROFILE_SQL = r"""
WITH o AS (
  SELECT count(*) AS rows, count(DISTINCT user_id) AS users,
    count(*) FILTER (WHERE survey_source = 'interview') AS interview_rows,
    count(*) FILTER (WHERE survey_source = 'diary') AS diary_rows,
    max(amount_usd) AS max_amount, median(amount_usd) AS median_amount
  FROM labelled_transactions
),
c AS (SELECT coalesce(category, 'Unknown') AS category, count(*) AS cat_rows FROM labelled_transactions GROUP BY 1)
SELECT c.category, c.cat_rows::BIGINT AS cat_rows, c.cat_rows / o.rows AS share,
  CASE WHEN c.cat_rows / o.rows > 0.25 THEN 'dominant' WHEN c.cat_rows < 10 THEN 'rare' END AS warning,
  o.rows::BIGINT AS rows, o.users::BIGINT AS users, o.interview_rows::BIGINT AS interview_rows,
  o.diary_rows::BIGINT AS diary_rows, o.max_amount, o.median_amount
FROM c, o
"""


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    return T.encode_labels(_clean(spark, base))


ENCODE_LABELS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label_index
FROM (SELECT DISTINCT category FROM clean)
"""


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return T.class_weights(_clean(spark, base))


CLASS_WEIGHTS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT category, count(*)::BIGINT AS class_rows,
  (SELECT count(*) FROM clean) / ((SELECT count(DISTINCT category) FROM clean) * count(*)) AS weight
FROM clean GROUP BY category
"""


def split_by_user(spark: SparkSession, base: str) -> DataFrame:
    return T.split_by_user(_clean(spark, base)).select("transaction_id", "user_id", "split")


def split_by_time(spark: SparkSession, base: str) -> DataFrame:
    clean = _clean(spark, base)
    order = [F.col(c) for c in ["date", "transaction_id"] + [c for c in T.LABELLED_COLUMNS if c not in ("date", "transaction_id")]]
    return T.split_by_time(clean, order).select("transaction_id", "date", "split")


SPLIT_BY_TIME_SQL = "WITH " + CLEAN_CTE + r"""
SELECT transaction_id, date,
  CASE WHEN row_number() OVER (ORDER BY date, transaction_id, user_id, newid, diary_newid, survey_source, payee,
                                        amount_usd, day_of_week, category, family_size, has_children)
            <= floor(0.8 * (SELECT count(*) FROM clean)) THEN 'train' ELSE 'val' END AS split
FROM clean
"""


def split_user_history(spark: SparkSession, base: str) -> DataFrame:
    return T.split_user_history(_clean(spark, base)).select("transaction_id", "user_id", "part")


SPLIT_USER_HISTORY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT transaction_id, user_id,
  CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY date, transaction_id)
            <= greatest(1, floor(0.7 * count(*) OVER (PARTITION BY user_id))) THEN 'history' ELSE 'test' END AS part
FROM clean
"""


def expanding_folds(spark: SparkSession, base: str) -> DataFrame:
    return T.expanding_folds(_clean(spark, base)).select(F.col("fold").cast("int"), "transaction_id", "part")


EXPANDING_FOLDS_SQL = "WITH " + CLEAN_CTE + r""",
b AS (SELECT min(date) AS m0, max(date) AS mx FROM clean),
f AS (
  SELECT k AS fold, (m0 + to_months(k))::DATE AS cut, (m0 + to_months(k + 1))::DATE AS fin
  FROM b, range(6, 601) r(k) WHERE (m0 + to_months(k + 1))::DATE <= mx
),
rows AS (
  SELECT f.fold, c.transaction_id, CASE WHEN c.date < f.cut THEN 'train' ELSE 'test' END AS part
  FROM f JOIN clean c ON c.date < f.fin
)
SELECT fold::INT AS fold, transaction_id, part FROM rows
WHERE fold IN (SELECT fold FROM rows GROUP BY fold HAVING count(*) FILTER (WHERE part = 'train') > 0
               AND count(*) FILTER (WHERE part = 'test') > 0)
"""


def char_ngram_tfidf(spark: SparkSession, base: str) -> DataFrame:
    docs = T.training_text(_clean(spark, base)).select(
        F.monotonically_increasing_id().alias("doc_id"), "transaction_id", "text"
    )
    return T.char_ngram_tfidf(docs, keep=("transaction_id",)).select("transaction_id", "ngram", "weight")


CHAR_NGRAM_TFIDF_SQL = TEXT_MACROS + "WITH " + CLEAN_CTE + r""",
docs AS (SELECT row_number() OVER () AS doc, transaction_id, lower(norm_train(payee)) AS text FROM clean),
words AS (
  SELECT doc, transaction_id, ' ' || w || ' ' AS p
  FROM (SELECT doc, transaction_id, unnest(regexp_split_to_array(text, '\s+')) AS w FROM docs) WHERE w <> ''
),
sizes AS (SELECT doc, transaction_id, p, unnest([2, 3, 4]) AS n FROM words),
grams AS (
  SELECT doc, transaction_id, substr(p, i, n) AS g
  FROM (SELECT *, unnest(range(1, length(p) - n + 2)) AS i FROM sizes WHERE length(p) >= n)
),
tf AS (SELECT doc, transaction_id, g, count(*) AS c FROM grams GROUP BY ALL),
st AS (SELECT g, sum(c) AS total, count(*) AS df FROM tf GROUP BY g),
vocab AS (SELECT g, df FROM st ORDER BY total DESC, g LIMIT 50000),
w AS (
  SELECT tf.doc, tf.transaction_id, tf.g,
    (1 + ln(tf.c)) * (ln((1 + (SELECT count(*) FROM docs)) / (1 + v.df)) + 1) AS raw
  FROM tf JOIN vocab v USING (g)
)
SELECT transaction_id, g AS ngram, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight FROM w
"""


def export_labelled_text(spark: SparkSession, base: str) -> DataFrame:
    """Training corpus lines, written as one text folder."""
    rows = T.transaction_features(_clean(spark, base))
    lines = rows.select(
        F.concat(F.lit("__label__"), F.regexp_replace("category", " ", "_"), F.lit(" "), F.col("text")).alias("line")
    )
    lines.write.mode("overwrite").text(new_output_path(spark, "labelled_text"))
    return lines


EXPORT_LABELLED_TEXT_SQL = TEXT_MACROS + "WITH " + CLEAN_CTE + r"""
SELECT '__label__' || replace(category, ' ', '_') || ' ' || norm_serve(payee) || ' | amount:'
  || amount_bin(amount_usd) || ' | day:' || dayname(date) AS line
FROM clean
"""

RETRAIN_MIN_ROWS = 100
RETRAIN_MIN_LABELS = 10
RETRAIN_WARN_LABEL_ROWS = 5
RETRAIN_COLUMNS = ["transaction_id", "user_id", "feature_vector", "label", "split", "source", "date"]


def retraining_rows(feedback: DataFrame) -> DataFrame:
    """Reviewed first-layer feedback, featurized and split 80/20 in time."""
    def empty(c: str):
        return F.col(c).isNull() | (trim_ws(F.col(c)) == "")

    cand = feedback.where(
        F.coalesce("reviewed_by_user", F.lit(False)) & (F.col("source") == "layer1")
        & ~empty("final_label") & ~empty("payee") & F.col("date").isNotNull()
    )
    payee = F.upper(trim_ws(F.col("payee")))
    b = amount_bin(F.col("amount").cast("double") / 100)
    fv = F.concat(payee, F.lit(" | amount:"), b, F.lit(" | day:"), F.date_format("date", "EEEE"))
    feats = cand.select(
        "transaction_id", "user_id", fv.alias("feature_vector"), F.col("final_label").alias("label"),
        F.lit("feedback").alias("source"), "date", "timestamp", "id",
    )
    order = [F.col("date"), F.col("timestamp").asc_nulls_last(), F.col("id")]
    return T.split_by_time(feats, order).select(*RETRAIN_COLUMNS, "id")


def check_retraining_rows(rows: DataFrame) -> None:
    """Raise ``QualityGateError`` when the retraining set has too few rows or labels."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels")).first()
    if stats["n"] < RETRAIN_MIN_ROWS or stats["labels"] < RETRAIN_MIN_LABELS:
        raise QualityGateError(
            f"retraining set has {stats['n']} rows and {stats['labels']} labels; "
            f"needs {RETRAIN_MIN_ROWS} and {RETRAIN_MIN_LABELS}"
        )


def build_retraining_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The gated retraining set, written under a new version with a manifest."""
    rows = retraining_rows(load(spark, base, "feedback")).select(*RETRAIN_COLUMNS)
    check_retraining_rows(rows)
    counts = rows.groupBy("label").count()
    for r in counts.where(F.col("count") < RETRAIN_WARN_LABEL_ROWS).collect():
        log.warning("label %r has only %d rows", r["label"], r["count"])
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    root = f"{shared_root(spark)}/datasets/retraining/version={version}"
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{root}/data")
    by_split = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").cast("string").alias("first_date"),
        F.max("date").cast("string").alias("last_date"),
    )
    manifest = {
        "version": version,
        "splits": [r.asDict() for r in by_split.collect()],
        "label_counts": {r["label"]: r["count"] for r in counts.collect()},
    }
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode("overwrite").text(
        f"{root}/manifest"
    )
    return spark.read.parquet(f"{root}/data").select(*RETRAIN_COLUMNS)


RETRAINING_CTE = TEXT_MACROS + r"""
WITH cand AS (
  SELECT * FROM feedback
  WHERE coalesce(reviewed_by_user, false) AND source = 'layer1' AND trim_ws(coalesce(final_label, '')) <> ''
    AND trim_ws(coalesce(payee, '')) <> '' AND date IS NOT NULL
),
gate AS (SELECT count(*) >= 100 AND count(DISTINCT final_label) >= 10 AS ok, count(*) AS n FROM cand),
retraining AS (
  SELECT transaction_id, user_id,
    upper(trim_ws(payee)) || ' | amount:' || amount_bin(amount / 100.0) || ' | day:' || dayname(date) AS feature_vector,
    final_label AS label,
    CASE WHEN row_number() OVER (ORDER BY date, timestamp NULLS LAST, id) <= floor(0.8 * (SELECT n FROM gate))
         THEN 'train' ELSE 'val' END AS split,
    'feedback' AS source, date
  FROM cand WHERE (SELECT ok FROM gate)
)
"""

BUILD_RETRAINING_DATASET_SQL = RETRAINING_CTE + "SELECT * FROM retraining"


def _drift_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, base, "labelled_transactions"), load(spark, base, "feedback")


DRIFT_COLUMNS = [
    "baseline_rows", "live_rows", "category_jsd", "amount_jsd", "new_payee_ratio", "missing_payee",
    "missing_amount", "low_confidence", "status",
]


def _share_map(dist: DataFrame):
    """A one-value subquery: the distribution as a label-to-share map."""
    return dist.agg(F.map_from_entries(F.collect_list(F.struct("_key", "share")))).scalar()


def drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Drift of live predictions against the training baseline, also
    written as a versioned JSON record with both label distributions."""
    baseline, live = _drift_inputs(spark, base)
    report = E.drift(baseline, live).withColumn("baseline_rows", baseline.agg(F.count(F.lit(1))).scalar())
    report = report.select(*DRIFT_COLUMNS)
    base_dist = E.shares(baseline, [], F.coalesce(F.col("category"), F.lit("Unknown")), "share")
    live_dist = E.shares(live, [], F.coalesce(F.col("original_prediction"), F.lit("Unknown")), "share")
    record = report.withColumns({"baseline_distribution": _share_map(base_dist), "live_distribution": _share_map(live_dist)})
    record.coalesce(1).write.mode("overwrite").json(new_output_path(spark, "drift_reports"))
    return report


DRIFT_CTE = TEXT_MACROS + r"""
WITH base AS (SELECT * FROM labelled_transactions),
bcat AS (SELECT coalesce(category, 'Unknown') AS k, count(*) / sum(count(*)) OVER () AS p FROM base GROUP BY 1),
bamt AS (SELECT amount_bin(amount_usd) AS k, count(*) / sum(count(*)) OVER () AS p FROM base GROUP BY 1),
bpay AS (SELECT DISTINCT upper(trim_ws(payee)) AS pk FROM base WHERE trim_ws(coalesce(payee, '')) <> ''),
lcat AS (SELECT g, coalesce(original_prediction, 'Unknown') AS k,
           count(*) / sum(count(*)) OVER (PARTITION BY g) AS q FROM live GROUP BY 1, 2),
lamt AS (SELECT g, amount_bin(amount / 100.0) AS k, count(*) / sum(count(*)) OVER (PARTITION BY g) AS q
         FROM live GROUP BY 1, 2),
groups AS (SELECT DISTINCT g FROM live),
kc AS (SELECT g, k FROM groups, bcat UNION SELECT g, k FROM lcat),
jc AS (
  SELECT kc.g, coalesce(b.p, 0) AS p, coalesce(l.q, 0) AS q
  FROM kc LEFT JOIN bcat b ON b.k = kc.k LEFT JOIN lcat l ON l.g = kc.g AND l.k = kc.k
),
ka AS (SELECT g, k FROM groups, bamt UNION SELECT g, k FROM lamt),
ja AS (
  SELECT ka.g, coalesce(b.p, 0) AS p, coalesce(l.q, 0) AS q
  FROM ka LEFT JOIN bamt b ON b.k = ka.k LEFT JOIN lamt l ON l.g = ka.g AND l.k = ka.k
),
jsd_c AS (
  SELECT g, round(least(1.0,
    0.5 * sum(CASE WHEN p > 0 THEN p * ln((p + 1e-10) / ((p + q) / 2 + 1e-10)) ELSE 0 END)
    + 0.5 * sum(CASE WHEN q > 0 THEN q * ln((q + 1e-10) / ((p + q) / 2 + 1e-10)) ELSE 0 END)), 4) AS category_jsd
  FROM jc GROUP BY g
),
jsd_a AS (
  SELECT g, round(least(1.0,
    0.5 * sum(CASE WHEN p > 0 THEN p * ln((p + 1e-10) / ((p + q) / 2 + 1e-10)) ELSE 0 END)
    + 0.5 * sum(CASE WHEN q > 0 THEN q * ln((q + 1e-10) / ((p + q) / 2 + 1e-10)) ELSE 0 END)), 4) AS amount_jsd
  FROM ja GROUP BY g
),
lp AS (SELECT DISTINCT g, upper(trim_ws(payee)) AS pk FROM live WHERE trim_ws(coalesce(payee, '')) <> ''),
newp AS (
  SELECT lp.g, round((count(*) FILTER (WHERE b.pk IS NULL)) / count(*), 4) AS new_payee_ratio
  FROM lp LEFT JOIN bpay b ON b.pk = lp.pk GROUP BY lp.g
),
qual AS (
  SELECT g, count(*) AS live_rows,
    count(*) FILTER (WHERE payee IS NULL OR payee = '') AS missing_payee,
    count(*) FILTER (WHERE amount IS NULL OR amount = 0) AS missing_amount,
    count(*) FILTER (WHERE original_confidence IS NOT NULL AND original_confidence <> 0
                     AND original_confidence < 0.3) AS low_confidence
  FROM live GROUP BY g HAVING count(*) >= 10
),
drift AS (
  SELECT q.g, q.live_rows::BIGINT AS live_rows, c.category_jsd, a.amount_jsd,
    coalesce(n.new_payee_ratio, 0.0)::DOUBLE AS new_payee_ratio, q.missing_payee::BIGINT AS missing_payee,
    q.missing_amount::BIGINT AS missing_amount, q.low_confidence::BIGINT AS low_confidence,
    CASE WHEN c.category_jsd > 0.15 OR a.amount_jsd > 0.15 THEN 'ALERT'
         WHEN coalesce(n.new_payee_ratio, 0) > 0.3 OR q.low_confidence / q.live_rows > 0.2 THEN 'WARNING'
         ELSE 'OK' END AS status
  FROM qual q LEFT JOIN jsd_c c USING (g) LEFT JOIN jsd_a a USING (g) LEFT JOIN newp n USING (g)
)
"""

DRIFT_REPORT_SQL = DRIFT_CTE.replace("WITH base AS", "WITH live AS (SELECT *, 1 AS g FROM feedback),\nbase AS") + r"""
SELECT (SELECT count(*) FROM labelled_transactions)::BIGINT AS baseline_rows, live_rows, category_jsd, amount_jsd,
  new_payee_ratio, missing_payee, missing_amount, low_confidence, status
FROM drift
"""


def monthly_category_drift(spark: SparkSession, base: str) -> DataFrame:
    baseline, live = _drift_inputs(spark, base)
    in_utc = F.to_utc_timestamp(as_instant(live, "timestamp"), F.current_timezone())
    live = live.withColumn("month", F.trunc(in_utc, "month")).where(F.col("month").isNotNull())
    return E.drift(baseline, live, ["month"]).select(
        "month", "live_rows", "category_jsd", "amount_jsd", "new_payee_ratio", "status"
    )


MONTHLY_CATEGORY_DRIFT_SQL = DRIFT_CTE.replace(
    "WITH base AS",
    "WITH live AS (SELECT *, date_trunc('month', timestamp)::DATE AS g FROM feedback WHERE timestamp IS NOT NULL),\nbase AS",
) + r"""
SELECT g AS month, live_rows, category_jsd, amount_jsd, new_payee_ratio, status FROM drift
"""


def _report(spark: SparkSession, base: str) -> DataFrame:
    return E.classification_report(E.reviewed_pairs(load(spark, base, "feedback")))


def feedback_classification_report(spark: SparkSession, base: str) -> DataFrame:
    return _report(spark, base)


REPORT_CTE = TEXT_MACROS + r"""
WITH pairs AS (
  SELECT source, trim_ws(final_label) AS truth, original_prediction AS pred FROM feedback
  WHERE coalesce(reviewed_by_user, false) AND final_label IS NOT NULL AND original_prediction IS NOT NULL
),
labels AS (SELECT truth AS label FROM pairs UNION SELECT pred FROM pairs),
rep AS (
  SELECT l.label,
    (SELECT count(*) FROM pairs WHERE truth = l.label AND pred = l.label) AS tp,
    (SELECT count(*) FROM pairs WHERE pred = l.label) AS npred,
    (SELECT count(*) FROM pairs WHERE truth = l.label) AS support
  FROM labels l
),
rep2 AS (
  SELECT label, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM rep
),
report AS (
  SELECT label, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    support::BIGINT AS support
  FROM rep2
)
"""

FEEDBACK_CLASSIFICATION_REPORT_SQL = REPORT_CTE + "SELECT * FROM report"


def model_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    return E.quality_gate(E.f1_summary(_report(spark, base))).select("weighted_f1", "macro_f1", "passed")


MODEL_QUALITY_GATE_SQL = REPORT_CTE + r"""
SELECT sum(f1 * support) / sum(support) AS weighted_f1, avg(f1) AS macro_f1,
  sum(f1 * support) / sum(support) >= 0.75 AND avg(f1) >= 0.55 AS passed
FROM report WHERE support > 0
"""


def routing_report(spark: SparkSession, base: str) -> DataFrame:
    fb = load(spark, base, "feedback").withColumn("source", F.coalesce("source", F.lit("unknown")))
    counts = fb.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    f1 = E.f1_summary(E.classification_report(E.reviewed_pairs(fb), ["source"]), ["source"])
    return counts.join(f1, "source", "left").select("source", "rows", (F.col("rows") / total).alias("share"), "weighted_f1")


ROUTING_REPORT_SQL = TEXT_MACROS + r"""
WITH fb AS (SELECT *, coalesce(source, 'unknown') AS src FROM feedback),
pairs AS (
  SELECT src, trim_ws(final_label) AS truth, original_prediction AS pred FROM fb
  WHERE coalesce(reviewed_by_user, false) AND final_label IS NOT NULL AND original_prediction IS NOT NULL
),
labels AS (SELECT src, truth AS label FROM pairs UNION SELECT src, pred FROM pairs),
rep AS (
  SELECT l.src, l.label,
    (SELECT count(*) FROM pairs p WHERE p.src = l.src AND truth = l.label AND pred = l.label) AS tp,
    (SELECT count(*) FROM pairs p WHERE p.src = l.src AND pred = l.label) AS npred,
    (SELECT count(*) FROM pairs p WHERE p.src = l.src AND truth = l.label) AS support
  FROM labels l
),
f AS (
  SELECT src, support, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS p,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM rep
),
w AS (
  SELECT src, sum(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END * support) / sum(support) AS weighted_f1
  FROM f WHERE support > 0 GROUP BY src
)
SELECT c.src AS source, c.n::BIGINT AS rows, c.n / (SELECT count(*) FROM fb) AS share, w.weighted_f1
FROM (SELECT src, count(*) AS n FROM fb GROUP BY src) c LEFT JOIN w USING (src)
"""


def feedback_funnel(spark: SparkSession, base: str) -> DataFrame:
    fb = load(spark, base, "feedback")
    reviewed = F.coalesce("reviewed_by_user", F.lit(False))
    agg = fb.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("original_confidence") >= 0.6).alias("auto_filled"),
        F.count_if(reviewed).alias("reviewed"),
        F.count_if(~reviewed).alias("no_action"),
        F.count_if(reviewed & (trim_ws(F.col("final_label")) == F.col("original_prediction"))).alias("correct"),
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("reviewed") > 0, F.col("correct") / F.col("reviewed"))
    )


FEEDBACK_FUNNEL_SQL = TEXT_MACROS + r"""
SELECT count(*)::BIGINT AS rows, (count(*) FILTER (WHERE original_confidence >= 0.6))::BIGINT AS auto_filled,
  (count(*) FILTER (WHERE coalesce(reviewed_by_user, false)))::BIGINT AS reviewed,
  (count(*) FILTER (WHERE NOT coalesce(reviewed_by_user, false)))::BIGINT AS no_action,
  (count(*) FILTER (WHERE coalesce(reviewed_by_user, false) AND trim_ws(final_label) = original_prediction))::BIGINT
    AS correct,
  CASE WHEN count(*) FILTER (WHERE coalesce(reviewed_by_user, false)) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE coalesce(reviewed_by_user, false) AND trim_ws(final_label) = original_prediction))
            / (count(*) FILTER (WHERE coalesce(reviewed_by_user, false))) END AS accuracy
FROM feedback
"""

RECENT_PREDICTIONS = 10000
# Cumulative confidence thresholds 0.3, 0.4, ..., 1.0.
THRESHOLDS = [round(t / 10, 1) for t in range(3, 11)]


def prediction_metrics(spark: SparkSession, base: str) -> DataFrame:
    fb = load(spark, base, "feedback")
    recent = fb.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(RECENT_PREDICTIONS)
    c = F.col("original_confidence")
    stats = recent.agg(
        F.avg(c).alias("mean_confidence"), *[F.count_if(c >= t).alias(f"_t{i}") for i, t in enumerate(THRESHOLDS)]
    )
    t = stats.withColumn("requests", fb.agg(F.count(F.lit(1))).scalar())
    rows = F.explode(F.array(*[F.struct(F.lit(th).alias("threshold"), F.col(f"_t{i}").alias("at_least"))
                               for i, th in enumerate(THRESHOLDS)]))
    return t.select("requests", "mean_confidence", rows.alias("_r")).select(
        F.col("_r.threshold").alias("threshold"), "requests", "mean_confidence", F.col("_r.at_least").alias("at_least")
    )


PREDICTION_METRICS_SQL = r"""
WITH recent AS (SELECT original_confidence AS c FROM feedback ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 10000),
t AS (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])::DOUBLE AS threshold)
SELECT threshold, (SELECT count(*) FROM feedback)::BIGINT AS requests, (SELECT avg(c) FROM recent) AS mean_confidence,
  (SELECT count(*) FROM recent WHERE c >= threshold)::BIGINT AS at_least
FROM t
"""


def match_households(spark: SparkSession, base: str) -> DataFrame:
    return T.match_households(load(spark, base, "survey_households"))


def sample_households(spark: SparkSession, base: str) -> DataFrame:
    return T.sample_households(load(spark, base, "survey_households"))
