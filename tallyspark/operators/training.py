"""Training-data preparation for the transaction categorizer.

Labelled transactions are cleaned, featurized and split here.  Every split
is exact and reproducible: held-out users and samples are chosen by ranking
a seeded hash, and "the first N rows by date" uses an exact distributed
rank rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.amounts import amount_bin
from tallyspark.functions.text import normalize_payee_serving, normalize_payee_training, trim_ws
from tallyspark.operators.ranking import floor_fraction, global_rank

# Usable training amounts are in (0, MAX_AMOUNT_USD] dollars.
MAX_AMOUNT_USD = 5000.0
MIN_USER_ROWS = 10

# The 29 categories a model may predict; anything else is served as Other.
CATEGORIES = [
    "Alcohol", "Charitable Giving", "Childcare", "Clothing", "Dining Out", "Education",
    "Entertainment", "Groceries", "Health Insurance", "Healthcare", "Home Improvement",
    "Household Supplies", "Insurance", "Other", "Personal Care", "Pets", "Phone & Internet",
    "Property Tax", "Public Transit", "Reading", "Rent / Mortgage", "Savings", "Streaming",
    "Tobacco", "Transport", "Travel", "Utilities", "Vehicle Insurance", "Vehicle Payment",
]

LABELLED_COLUMNS = [
    "transaction_id", "user_id", "newid", "diary_newid", "survey_source", "payee", "amount_usd",
    "date", "day_of_week", "category", "family_size", "has_children",
]


def clean_transactions(df: DataFrame, min_rows: int = MIN_USER_ROWS) -> DataFrame:
    """Drop unusable rows, then users left with fewer than ``min_rows`` rows.

    Per-user counts are a partial aggregation joined back, so no window
    ever holds a whole user's rows.
    """
    a = F.col("amount_usd")
    usable = df.where(
        a.isNotNull() & (a > 0) & (a <= MAX_AMOUNT_USD)
        & F.col("payee").isNotNull() & F.col("category").isNotNull() & F.col("date").isNotNull()
    )
    users = usable.groupBy("user_id").count().where(F.col("count") >= min_rows).select("user_id")
    return usable.join(users, usable["user_id"].eqNullSafe(users["user_id"]), "left_semi")


def merge_training_sets(base: DataFrame, increments: DataFrame) -> DataFrame:
    """Concatenate base rows and feedback increments, keeping one row per
    transaction: a base row when one exists, else the increment with the
    smallest feedback id.  Rows without a transaction id are all kept."""
    cols = ["transaction_id", "user_id", "payee", "category", "date"]
    b = base.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_fid"), F.lit("base").alias("origin"))
    i = increments.select(*cols, F.lit(1).alias("_src"), F.col("id").alias("_fid"), F.lit("feedback").alias("origin"))
    allrows = b.unionByName(i)
    keyed = allrows.where(F.col("transaction_id").isNotNull())
    best = keyed.groupBy("transaction_id").agg(
        F.min(F.struct("_src", "_fid", *[c for c in cols if c != "transaction_id"], "origin")).alias("_b")
    ).select("transaction_id", *[F.col(f"_b.{c}").alias(c) for c in cols if c != "transaction_id"], F.col("_b.origin").alias("origin"))
    nulls = allrows.where(F.col("transaction_id").isNull()).select(*cols, "origin")
    return best.select(*cols, "origin").unionByName(nulls)


def transaction_features(df: DataFrame, payee: str = "payee", dollars: Column | None = None) -> DataFrame:
    """Add ``weekday``, ``amount_bin`` and the model ``text``
    ``PAYEE_KEY | amount:BIN | day:Weekday``."""
    dollars = F.col("amount_usd") if dollars is None else dollars
    weekday = F.date_format("date", "EEEE")
    b = amount_bin(dollars)
    text = F.concat(normalize_payee_serving(F.col(payee)), F.lit(" | amount:"), b, F.lit(" | day:"), weekday)
    return df.withColumns({"weekday": weekday, "amount_bin": b, "text": text})


def encode_labels(train: DataFrame) -> DataFrame:
    """Zero-based label index in code-point order of the category names."""
    labels = train.where(F.col("category").isNotNull()).select("category").distinct()
    ranked = global_rank(labels, [F.col("category").cast("binary")], "_r")
    return ranked.select("category", (F.col("_r") - 1).cast("int").alias("label_index"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights ``rows / (classes * class_rows)``."""
    counts = train.groupBy("category").agg(F.count(F.lit(1)).alias("class_rows"))
    rows = counts.agg(F.sum("class_rows")).scalar()
    classes = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select("category", "class_rows", (rows / (classes * F.col("class_rows"))).alias("weight"))


def seeded_order(col: str, seed: int) -> Column:
    """A reproducible pseudo-random order key for ``col``."""
    return F.xxhash64(F.col(col), F.lit(seed))


def split_by_user(df: DataFrame, val_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``floor(users * val_frac)`` whole users are 'val'."""
    users = df.select("user_id").distinct().where(F.col("user_id").isNotNull())
    ranked = global_rank(users, [seeded_order("user_id", seed), F.col("user_id")], "_r")
    n = users.agg(F.count(F.lit(1))).scalar()
    val = ranked.where(F.col("_r") <= floor_fraction(n, val_frac)).select("user_id", F.lit(True).alias("_val"))
    return df.join(val, "user_id", "left").withColumn(
        "split", F.when(F.coalesce("_val", F.lit(False)), F.lit("val")).otherwise(F.lit("train"))
    ).drop("_val")


def split_by_time(df: DataFrame, order: list[Column], train_frac: float = 0.8) -> DataFrame:
    """Add ``split``: the first ``floor(rows * train_frac)`` rows in ``order`` train."""
    ranked = global_rank(df, order, "_r")
    n = df.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumn(
        "split", F.when(F.col("_r") <= floor_fraction(n, train_frac), F.lit("train")).otherwise(F.lit("val"))
    ).drop("_r")


def split_user_history(df: DataFrame, frac: float = 0.7) -> DataFrame:
    """Add ``part``: each user's first ``max(1, floor(n * frac))`` rows by
    date then id are 'history', the rest 'test'.

    A row's position is the count of the user's rows on earlier days (from a
    small per-user, per-day table) plus its number within its day, so no
    window holds more than one day of one user.
    """
    per_day = df.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("_d"))
    before = Window.partitionBy("user_id").orderBy(F.col("date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "user_id", "date", F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_off"),
        F.sum("_d").over(Window.partitionBy("user_id")).alias("_n"),
    )
    within = Window.partitionBy("user_id", "date").orderBy("transaction_id")
    t = df.withColumn("_in", F.row_number().over(within)).join(offsets, ["user_id", "date"], "left")
    t = t.withColumn("_r", F.col("_off") + F.col("_in"))
    keep = F.greatest(F.lit(1), floor_fraction(F.col("_n"), frac))
    return t.withColumn("part", F.when(F.col("_r") <= keep, F.lit("history")).otherwise(F.lit("test"))).drop(
        "_r", "_n", "_in", "_off"
    )


def expanding_folds(df: DataFrame, first_fold: int = 6, window_months: int = 1) -> DataFrame:
    """``(fold, <df columns>, part)`` for monthly expanding-window folds.

    Cutoff k is the earliest date plus k months; fold k trains on rows
    before it and tests on the next ``window_months``.  The fold table has
    one row per month, so it is broadcast to the rows.
    """
    bounds = df.agg(F.min("date").alias("_m0"), F.max("date").alias("_mx"))
    last_fold = F.greatest(F.lit(first_fold), F.ceil(F.months_between("_mx", "_m0")).cast("int"))
    folds = bounds.select(
        "_m0", "_mx", F.explode(F.sequence(F.lit(first_fold), last_fold)).alias("fold")
    ).withColumns(
        {"_cut": F.add_months("_m0", F.col("fold")), "_end": F.add_months("_m0", F.col("fold") + window_months)}
    ).where(F.col("_end") <= F.col("_mx")).select("fold", "_cut", "_end")
    j = df.join(F.broadcast(folds), F.col("date") < F.col("_end"))
    t = j.withColumn("part", F.when(F.col("date") < F.col("_cut"), F.lit("train")).otherwise(F.lit("test")))
    sizes = t.groupBy("fold").agg(
        F.count_if(F.col("part") == "train").alias("_tr"), F.count_if(F.col("part") == "test").alias("_te")
    ).where((F.col("_tr") > 0) & (F.col("_te") > 0)).select("fold")
    return t.join(F.broadcast(sizes), "fold", "left_semi").drop("_cut", "_end")


def char_ngrams(text: Column, n_min: int = 2, n_max: int = 4) -> Column:
    """Every 2- to 4-character substring of each space-padded word."""
    words = F.filter(F.split(text, r"\s+"), lambda w: F.length(w) > 0)

    def grams(w: Column) -> Column:
        p = F.concat(F.lit(" "), w, F.lit(" "))
        per_n = F.transform(
            F.sequence(F.lit(n_min), F.lit(n_max)),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(p) - n + 1, F.lit(1))),
                lambda i: F.substring(p, i, n),
            ),
        )
        return F.flatten(per_n)

    return F.filter(F.flatten(F.transform(words, grams)), lambda g: F.length(g) >= n_min)


def char_ngram_tfidf(docs: DataFrame, vocab_size: int = 50000, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, *keep, ngram, weight)`` sublinear TF-IDF over character
    n-grams, unit length per document, restricted to the ``vocab_size`` most
    frequent n-grams.  ``docs`` has ``doc_id``, ``text`` and the ``keep``
    columns, which are carried through.
    """
    grams = docs.select("doc_id", *keep, F.explode(char_ngrams(F.col("text"))).alias("ngram"))
    tf = grams.groupBy("doc_id", *keep, "ngram").agg(F.count(F.lit(1)).alias("c"))
    stats = tf.groupBy("ngram").agg(F.sum("c").alias("_total"), F.count(F.lit(1)).alias("_df"))
    vocab = stats.orderBy(F.col("_total").desc(), F.col("ngram")).limit(vocab_size)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    # The vocabulary holds at most vocab_size rows, so it is broadcast.
    w = tf.join(F.broadcast(vocab), "ngram")
    raw = (1 + F.log(F.col("c"))) * (F.log((1 + n_docs) / (1 + F.col("_df"))) + 1)
    w = w.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("doc_id")))
    return w.select("doc_id", *keep, "ngram", (F.col("_raw") / norm).alias("weight"))


def survey_category_spend(households: DataFrame, interview_map: dict, diary_map: dict, diary_factor: float) -> DataFrame:
    """Per household and category, positive total spend in dollars.

    Interview columns are quarterly; diary columns are weekly and are
    multiplied by ``diary_factor`` to cover a quarter.
    """
    h = positive_households(households)
    pairs = [(s, col, cat, 1.0) for col, cat in interview_map.items() for s in ["interview"]]
    pairs += [(s, col, cat, diary_factor) for col, cat in diary_map.items() for s in ["diary"]]
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(s).alias("_s"), F.lit(cat).alias("category"),
                     (F.coalesce(F.col(col), F.lit(0.0)) * F.lit(f)).alias("_v"))
            for s, col, cat, f in pairs
        ])
    )
    t = h.select("newid", "survey", stack.alias("_x")).where(F.col("survey") == F.col("_x._s"))
    return (
        t.groupBy("newid", "survey", F.col("_x.category").alias("category"))
        .agg(F.sum("_x._v").alias("spend_usd"))
        .where(F.col("spend_usd") > 0)
    )


def positive_households(households: DataFrame) -> DataFrame:
    """Distinct household rows with a positive total: interview households
    by quarterly total spend, diary households by weekly food spend."""
    return households.distinct().where(
        ((F.col("survey") == "interview") & (F.col("totexpcq") > 0))
        | ((F.col("survey") == "diary") & (F.col("foodtot") > 0))
    )


def income_quintile(rank: Column) -> Column:
    """``min(4, int(5 * rank))``; a missing rank counts as the middle, quintile 2."""
    return F.least(F.lit(4), F.floor(F.coalesce(rank, F.lit(0.5)) * 5)).cast("int")


def household_cells(households: DataFrame) -> DataFrame:
    """``(newid, survey, kids, q, bls_urbn)``: the demographic cell of each
    household.  A missing child age counts as no children and a missing
    urban code as urban ('1')."""
    return households.select(
        "newid", "survey", (F.coalesce(F.col("childage"), F.lit(0)) > 0).alias("kids"),
        income_quintile(F.col("inc_rank")).alias("q"), F.coalesce(F.col("bls_urbn"), F.lit("1")).alias("bls_urbn"),
    )


def match_households(households: DataFrame, seed: int = 42) -> DataFrame:
    """Pair each interview household with a diary donor of its demographic cell.

    The cell is (has children, income quintile, urban code).  The quintile is
    relaxed by +1, -1, +2, -2 in turn; failing all, any diary household with
    the same children flag qualifies.  The donor is the cell member at a
    seeded position, found by an equi-join on (cell, position).  Without any
    such household both the donor and the relaxation are null.
    """
    h = household_cells(positive_households(households))
    diary = h.where(F.col("survey") == "diary")
    interview = h.where(F.col("survey") == "interview")
    steps = [(0, 0), (1, 1), (2, -1), (3, 2), (4, -2)]
    cells = diary.groupBy("kids", "q", "bls_urbn").agg(F.count(F.lit(1)).alias("_size"))
    tries = interview.select(
        "newid", "kids", "bls_urbn",
        F.explode(F.array(*[F.struct(F.lit(s).alias("step"), (F.col("q") + d).alias("cq")) for s, d in steps])).alias("_t"),
    ).select("newid", "kids", "bls_urbn", F.col("_t.step").alias("step"), F.col("_t.cq").alias("q"))
    found = tries.join(cells, ["kids", "q", "bls_urbn"]).groupBy("newid").agg(
        F.min(F.struct("step", "q", "_size")).alias("_b")
    )
    chosen = interview.select("newid", "kids", "bls_urbn").join(found, "newid", "left").select(
        "newid", "kids", "bls_urbn",
        F.coalesce(F.col("_b.step"), F.lit(5)).alias("relaxation"),
        F.col("_b.q").alias("q"),
    )
    pick = F.pmod(F.xxhash64(F.col("newid"), F.lit(seed)), F.col("_size")) + 1
    in_cell = diary.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("kids", "q", "bls_urbn").orderBy(seeded_order("newid", seed), "newid"))
    )
    exact = chosen.where(F.col("relaxation") < 5).join(cells, ["kids", "q", "bls_urbn"]).withColumn("_pos", pick).join(
        in_cell.select("kids", "q", "bls_urbn", "_pos", F.col("newid").alias("diary_newid")),
        ["kids", "q", "bls_urbn", "_pos"],
    )
    kid_sizes = diary.groupBy("kids").agg(F.count(F.lit(1)).alias("_size"))
    in_kids = diary.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("kids").orderBy(seeded_order("newid", seed), "newid"))
    )
    loose = chosen.where(F.col("relaxation") == 5).join(kid_sizes, "kids").withColumn("_pos", pick).join(
        in_kids.select("kids", "_pos", F.col("newid").alias("diary_newid")), ["kids", "_pos"]
    )
    cols = ["newid", "diary_newid", F.col("relaxation").cast("int").alias("relaxation")]
    return interview.select("newid").join(exact.select(*cols).unionByName(loose.select(*cols)), "newid", "left")


def sample_households(households: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, interview households)`` distinct interview
    households, numbered ``user_0001`` onward in a seeded random order."""
    ids = positive_households(households).where(F.col("survey") == "interview").select("newid").distinct()
    ranked = global_rank(ids, [seeded_order("newid", seed), F.col("newid")], "_r").where(F.col("_r") <= n)
    return ranked.select(F.format_string("user_%04d", F.col("_r").cast("int")).alias("user_id"), "newid")


def training_text(df: DataFrame) -> DataFrame:
    """Normalized training payee, lower-cased, as ``text``."""
    return df.withColumn("text", F.lower(normalize_payee_training(F.col("payee"))))


def trimmed_upper(col: Column) -> Column:
    return F.upper(trim_ws(col))
