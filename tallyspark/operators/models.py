"""The transaction categorizer: a shared text classifier and a per-user
nearest-neighbour vote.

Layer 1 is an MLlib pipeline.  The word model tokenizes the normalized
payee into words and word pairs with native expressions, counts them with
``CountVectorizer``, weights them with ``IDF`` and fits a multinomial
``LogisticRegression``.  The character model uses the exact sublinear
character n-gram TF-IDF weights computed in Spark SQL; only the final
assembly of each document's (index, weight) pairs into a sparse vector is a
small per-row helper.

Both models train on one weighted row per distinct text and label.  The loss
is a sum over rows, so the fit is that of all rows, while each of its many
passes reads a merchant's purchases once.

Layer 2 compares payees, not rows: every distinct normalized payee gets a
hashed sparse embedding (word tokens and character 3- and 4-grams hashed
into buckets with signed weights, unit length).  Similarities come from an
equi-join of query and history embeddings on ``(user, bucket)``, so only
payee pairs that share a bucket are ever formed, and a user's repeated
merchants are compared once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import normalize_payee_serving, normalize_payee_training
from tallyspark.operators import training as T
from tallyspark.operators.ranking import global_rank
from tallyspark.session import write_table

EMBED_DIMS = 256
NEIGHBOURS = 5
# Offline layer-2 preset: enough history and a close enough neighbour.
MIN_HISTORY = 10
MIN_SIMILARITY = 0.85


def word_tokens(text: Column) -> Column:
    """Words and adjacent word pairs of a text."""
    words = F.filter(F.split(text, r"\s+"), lambda w: F.length(w) > 0)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.when(F.size(words) > 1, F.concat(words[i - 1], F.lit(" "), words[i])),
    )
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def with_model_text(df: DataFrame, payee: str = "payee") -> DataFrame:
    """The model input: the training payee key and its tokens."""
    key = normalize_payee_training(F.col(payee))
    tokens = F.coalesce(word_tokens(key), F.array().cast("array<string>"))
    return df.withColumns({"model_text": key, "tokens": tokens})


def fit_word_model(train: DataFrame, label: str = "category", max_iter: int = 1000, reg: float = 1e-4) -> PipelineModel:
    """Word and word-pair logistic regression over the training payee key.

    The returned model needs only the payee: labels are indexed before the
    fit and mapped back to names by its last stage.
    """
    # Written once: the vocabulary, the document frequencies and the fit all read it.
    data = write_table(with_model_text(train.where(F.col(label).isNotNull())).select("tokens", label), "training_tokens")
    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc").fit(data)
    weigh = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="tf", minDF=1.0), IDF(inputCol="tf", outputCol="features"),
    ]).fit(data)
    distinct = data.groupBy("tokens", label).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    fit = LogisticRegression(
        maxIter=max_iter, regParam=reg, family="multinomial", standardization=False, weightCol="rows"
    ).fit(weigh.transform(indexer.transform(distinct)))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=[*weigh.stages, fit, to_name])


def predict(model: PipelineModel, df: DataFrame, payee: str = "payee") -> DataFrame:
    """Add ``predicted`` (top label) and ``confidence`` (its probability)."""
    scored = model.transform(with_model_text(df, payee))
    out = scored.withColumn("confidence", F.array_max(vector_to_array("probability")))
    return out.drop("model_text", "tokens", "tf", "features", "rawPrediction", "probability", "prediction")


def served_label(predicted: Column) -> Column:
    """Labels outside the category list are served as Other."""
    return F.when(predicted.isin(*T.CATEGORIES), predicted).otherwise(F.lit("Other"))


# ---------------------------------------------------------------- characters


def tfidf_fit(docs: DataFrame, vocab_size: int = 50000) -> DataFrame:
    """Vocabulary ``(ngram, index, idf)`` of the most frequent n-grams.

    ``docs`` has ``text``; idf is ``ln((1 + N) / (1 + df)) + 1``.
    """
    texts = docs.groupBy("text").agg(F.count(F.lit(1)).alias("_n"))
    grams = texts.select("text", "_n", F.explode(T.char_ngrams(F.col("text"))).alias("ngram"))
    tf = grams.groupBy("text", "_n", "ngram").agg(F.count(F.lit(1)).alias("_c"))
    stats = tf.groupBy("ngram").agg(F.sum(F.col("_c") * F.col("_n")).alias("_total"), F.sum("_n").alias("_df"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    top = stats.orderBy(F.col("_total").desc(), F.col("ngram")).limit(vocab_size)
    ranked = global_rank(top, [F.col("_total").desc(), F.col("ngram")], "_r")
    return ranked.select(
        "ngram", (F.col("_r") - 1).cast("int").alias("index"), (F.log((1 + n_docs) / (1 + F.col("_df"))) + 1).alias("idf")
    )


def tfidf_vectors(docs: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """``(key, features)``: unit-length sublinear TF-IDF sparse vectors."""
    size = vocab.agg(F.max("index")).first()[0]
    size = 0 if size is None else size + 1
    grams = docs.select(key, F.explode(T.char_ngrams(F.col("text"))).alias("ngram"))
    tf = grams.groupBy(key, "ngram").agg(F.count(F.lit(1)).alias("c")).join(F.broadcast(vocab), "ngram")
    w = tf.withColumn("_w", (1 + F.log("c")) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    w = w.withColumn("_w", F.col("_w") / norm)
    per_doc = w.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("index", "_w"))).alias("_e"))
    to_vec = F.udf(lambda e: SparseVector(size, [x[0] for x in e], [x[1] for x in e]), VectorUDT())
    return per_doc.select(key, to_vec("_e").alias("features"))


def fit_char_model(train: DataFrame, c: float = 1.0, max_iter: int = 1000) -> tuple[PipelineModel, DataFrame]:
    """Class-balanced logistic regression on character n-gram TF-IDF.

    ``train`` has ``text`` and ``category``.  The inverse
    regularization strength ``c`` maps to ``regParam = 1 / (c * rows)``.
    Returns the model and its vocabulary.
    """
    vocab = tfidf_fit(train)
    weights = T.class_weights(train).select("category", "weight")
    distinct = train.groupBy("text", "category").agg(F.count(F.lit(1)).alias("_rows"))
    data = tfidf_vectors(distinct.select("text").distinct(), vocab, "text").join(distinct, "text").join(
        F.broadcast(weights), "category"
    ).withColumn("weight", F.col("weight") * F.col("_rows"))
    n = train.count()
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip")
    lr = LogisticRegression(
        maxIter=max_iter, regParam=1.0 / (c * max(n, 1)), family="multinomial", standardization=False,
        weightCol="weight",
    )
    model = Pipeline(stages=[indexer, lr]).fit(data)
    labels = model.stages[0].labels
    full = PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)])
    return full, vocab


def predict_char(model: PipelineModel, vocab: DataFrame, docs: DataFrame) -> DataFrame:
    """``(row_key, predicted, probability)`` for documents with ``row_key`` and ``text``."""
    keyed = docs.select("row_key", F.coalesce("text", F.lit("")).alias("text"))
    texts = keyed.select("text").distinct()
    vecs = tfidf_vectors(texts, vocab, "text")
    missing = texts.join(vecs.select("text"), "text", "left_anti")
    size = vocab_size_of(vocab)
    empty = F.udf(lambda: SparseVector(size, [], []), VectorUDT())
    vecs = vecs.unionByName(missing.select("text", empty().alias("features")))
    scored = model.stages[-2].transform(vecs)
    scored = model.stages[-1].transform(scored)
    scored = scored.select("text", "predicted", F.array_max(vector_to_array("probability")).alias("probability"))
    return keyed.join(scored, "text").select("row_key", "predicted", "probability")


def vocab_size_of(vocab: DataFrame) -> int:
    size = vocab.agg(F.max("index")).first()[0]
    return 0 if size is None else size + 1


# --------------------------------------------------------------- embeddings


def payee_features(key: Column) -> Column:
    """Hashed features of a serving payee key: its words and the 3- and
    4-character grams of the key without spaces."""
    words = F.filter(F.split(key, " "), lambda w: F.length(w) > 0)
    squashed = F.regexp_replace(key, " ", "")
    grams = F.flatten(F.transform(
        F.array(F.lit(3), F.lit(4)),
        lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(squashed) - n + 1, F.lit(1))),
            lambda i: F.substring(squashed, i, n),
        ),
    ))
    grams = F.filter(grams, lambda g: F.length(g) >= 3)
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), F.transform(grams, lambda g: F.concat(F.lit("g:"), g)))


def embed_payees(payees: DataFrame, dims: int = EMBED_DIMS) -> DataFrame:
    """``(payee_key, bucket, value)``: unit-length hashed embedding of each
    distinct serving payee key.  Each feature lands in one bucket with a
    hashed sign and a hashed weight in [1, 2]."""
    keys = payees.select("payee_key").where(F.col("payee_key").isNotNull() & (F.col("payee_key") != "")).distinct()
    feats = keys.select("payee_key", F.explode(payee_features(F.col("payee_key"))).alias("_f"))
    sign = F.when(F.pmod(F.xxhash64(F.col("_f"), F.lit(1)), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    weight = 1.0 + F.pmod(F.xxhash64(F.col("_f"), F.lit(2)), F.lit(1000)) / 999.0
    bucket = F.pmod(F.xxhash64(F.col("_f"), F.lit(0)), F.lit(dims)).cast("int")
    summed = feats.groupBy("payee_key", bucket.alias("bucket")).agg(F.sum(sign * weight).alias("value"))
    norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("payee_key")))
    return summed.withColumn("value", F.col("value") / norm).where(F.col("value") != 0)


def with_payee_key(df: DataFrame, payee: str = "payee") -> DataFrame:
    return df.withColumn("payee_key", normalize_payee_serving(F.col(payee)))


def user_neighbors(queries: DataFrame, history: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query row, its ``k`` most similar history rows of the same user.

    ``queries`` has ``(query_id, user_id, payee_key)``; ``history`` has
    ``(transaction_id, user_id, payee_key, label)``.  Output
    ``(query_id, user_id, neighbor_id, label, similarity, rank)``; only
    neighbours with positive similarity are returned.  Ties are broken by
    rounded similarity, label descending, then id.
    """
    emb = embed_payees(queries.select("payee_key").unionByName(history.select("payee_key")))
    qp = queries.select("user_id", F.col("payee_key").alias("q_key")).distinct()
    hp = history.select("user_id", F.col("payee_key").alias("h_key")).distinct()
    q_emb = qp.join(emb.withColumnRenamed("payee_key", "q_key").withColumnRenamed("value", "qv"), "q_key")
    h_emb = hp.join(emb.withColumnRenamed("payee_key", "h_key").withColumnRenamed("value", "hv"), "h_key")
    sims = (
        q_emb.join(h_emb, ["user_id", "bucket"])
        .groupBy("user_id", "q_key", "h_key")
        .agg(F.sum(F.col("qv") * F.col("hv")).alias("similarity"))
        .where(F.col("similarity") > 0)
    )
    # k rows can come from at most k distinct payees, so only the k most
    # similar payees (ties kept) are expanded back to history rows.
    top_payees = sims.withColumn(
        "_pr", F.rank().over(Window.partitionBy("user_id", "q_key").orderBy(F.round("similarity", 6).desc()))
    ).where(F.col("_pr") <= k)
    rows = top_payees.join(
        history.select("user_id", F.col("payee_key").alias("h_key"), F.col("transaction_id").alias("neighbor_id"), "label"),
        ["user_id", "h_key"],
    )
    w = Window.partitionBy("user_id", "q_key").orderBy(
        F.round("similarity", 6).desc(), F.col("label").desc(), F.col("neighbor_id")
    )
    best = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return queries.select("query_id", "user_id", F.col("payee_key").alias("q_key")).join(best, ["user_id", "q_key"]).select(
        "query_id", "user_id", "neighbor_id", "label", "similarity", F.col("rank").cast("int")
    )


def neighbor_vote(neighbors: DataFrame) -> DataFrame:
    """Majority label of each query's neighbours; a tie goes to the label of
    the best-ranked neighbour.  Confidence is the top similarity even when
    that neighbour's label lost the vote."""
    per_label = neighbors.groupBy("query_id", "label").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank")
    )
    winner = per_label.groupBy("query_id").agg(
        F.max(F.struct("votes", (-F.col("best_rank")).alias("_nr"), "label")).alias("_w")
    )
    top = neighbors.groupBy("query_id").agg(
        F.least(F.max("similarity"), F.lit(1.0)).alias("confidence"), F.count(F.lit(1)).alias("n_neighbors")
    )
    return winner.join(top, "query_id").select(
        "query_id", F.col("_w.label").alias("predicted"), F.col("_w.votes").alias("votes"), "confidence", "n_neighbors"
    )
