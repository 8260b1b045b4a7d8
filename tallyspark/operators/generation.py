"""Labelled training transactions generated from survey households.

Quarterly (interview) and weekly (diary) category spending is split into
individual purchases, each purchase gets a merchant name and a date, and
the rows take the shape of the labelled training table.  All randomness is
a hash of stable keys and a seed, so a run is reproducible and every
household is processed independently: splitting a total is an ``aggregate``
over a ``sequence`` of draws inside one row, not a loop on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.training import match_households, sample_households, survey_category_spend

# Merchant names are built from a brand word and a category noun.
BRAND_WORDS = ["CORNER", "LANTERN", "SUMMIT", "TIDAL", "ORBIT", "COPPER", "GREEN", "HARBOR", "MAPLE", "PIONEER"]
CATEGORY_NOUNS = {
    "Groceries": "MARKET", "Dining Out": "GRILL", "Utilities": "POWER", "Phone & Internet": "MOBILE",
    "Transport": "FUEL", "Vehicle Payment": "AUTO FINANCE", "Vehicle Insurance": "AUTO INS", "Healthcare": "PHARMACY",
    "Health Insurance": "HEALTH PLAN", "Entertainment": "ARCADE", "Streaming": "STREAM", "Clothing": "APPAREL",
    "Childcare": "KIDS ACADEMY", "Pets": "PET SUPPLY", "Alcohol": "WINE SHOP", "Personal Care": "BARBER",
    "Education": "ACADEMY", "Home Improvement": "HARDWARE", "Insurance": "MUTUAL", "Savings": "INVEST",
    "Public Transit": "TRANSIT", "Travel": "TRAVEL", "Charitable Giving": "FOUNDATION", "Tobacco": "SMOKE SHOP",
    "Rent / Mortgage": "PROPERTIES", "Household Supplies": "HOME GOODS", "Reading": "BOOKS",
    "Property Tax": "COUNTY TREASURER", "Other": "PAYMENTS",
}


def uniform(seed: int, *keys: Column) -> Column:
    """A reproducible draw in [0, 1) from the keys and the seed."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0


def _lookup(mapping: dict, key: Column, default):
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def purchase_sizes(labelled: DataFrame) -> DataFrame:
    """Usual and largest purchase per category, as labelled transactions show them.

    The row with a null category is over all categories, for those without rows.
    """
    amounts = labelled.where("amount_usd > 0").select("category", "amount_usd")
    both = amounts.where("category is not null").unionByName(amounts.withColumn("category", F.lit(None).cast("string")))
    return both.groupBy("category").agg(
        F.percentile_approx("amount_usd", 0.5).alias("usual"), F.percentile_approx("amount_usd", 0.99).alias("largest")
    )


def disaggregate(totals: DataFrame, sizes: DataFrame, seed: int = 42) -> DataFrame:
    """Split each ``(newid, category, spend_usd)`` total into purchases that add up to it.

    There are as many purchases as the category's usual size asks for, and
    enough to keep each within the largest size.  The total is cut at evenly
    spaced points, each moved by up to half a step.  Output ``(newid, category,
    seq, amount_usd)``; totals that aren't positive give nothing.
    """
    own = F.broadcast(sizes.where("category is not null"))  # one row per category
    rest = F.broadcast(sizes.where("category is null").select(F.col("usual").alias("_usual"), F.col("largest").alias("_largest")))
    cents = F.bround(F.col("spend_usd") * 100).cast("long")
    sized = totals.withColumn("_cents", cents).where("_cents > 0").join(own, "category", "left").crossJoin(rest)
    usual, largest = F.coalesce("usual", "_usual") * 100, F.coalesce("largest", "_largest") * 100
    wanted = F.greatest(F.round(F.col("_cents") / usual), F.ceil(F.col("_cents") * 1.5 / largest), F.lit(1))
    cut = sized.withColumn("_n", F.least(wanted, F.col("_cents")).cast("int")).withColumn(
        "seq", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    )

    def spent_before(i: Column) -> Column:
        moved = i + uniform(seed, F.col("newid"), F.col("category"), i) / 2
        return F.when(i == 0, 0).when(i == F.col("_n"), F.col("_cents")).otherwise(F.floor(F.col("_cents") * moved / F.col("_n")))

    amount = (spent_before(F.col("seq") + 1) - spent_before(F.col("seq"))) / 100
    return cut.select("newid", "category", "seq", amount.alias("amount_usd")).where("amount_usd > 0")


def merchant_name(user: Column, category: Column, seq: Column, seed: int) -> Column:
    """A stable primary (80%) or secondary (20%) merchant per user and
    category, with store-number or order-code noise on some names."""
    primary = F.pmod(F.xxhash64(F.lit(seed), user, category, F.lit("primary")), F.lit(len(BRAND_WORDS)))
    offset = 1 + F.pmod(F.xxhash64(F.lit(seed), user, category, F.lit("secondary")), F.lit(len(BRAND_WORDS) - 1))
    use_primary = uniform(seed, user, category, seq, F.lit("pick")) < 0.8
    idx = F.when(use_primary, primary).otherwise(F.pmod(primary + offset, F.lit(len(BRAND_WORDS)))).cast("int")
    brand = F.element_at(F.array(*[F.lit(w) for w in BRAND_WORDS]), idx + 1)
    noun = _lookup(CATEGORY_NOUNS, category, "STORE")
    base = F.concat(brand, F.lit(" "), noun)
    style = F.pmod(F.xxhash64(F.lit(seed), brand, category), F.lit(3))
    number = F.pmod(F.xxhash64(F.lit(seed), user, category, seq, F.lit("no")), F.lit(9000)) + 1000
    code = F.upper(F.substring(F.md5(F.concat_ws("|", user, category, seq.cast("string"))), 1, 5))
    return (
        F.when(style == 0, F.concat(base, F.lit(" #"), number.cast("string")))
        .when(style == 1, F.concat(base, F.lit("*"), code))
        .otherwise(base)
    )


def purchase_date(year: int, user: Column, category: Column, seq: Column, seed: int) -> Column:
    """A date in ``year``; 30% of Sundays move to the Monday after."""
    days = 366 if year % 4 == 0 else 365
    d = F.date_add(F.lit(f"{year}-01-01").cast("date"), F.floor(uniform(seed, user, category, seq, F.lit("day")) * days).cast("int"))
    move = (F.dayofweek(d) == 1) & (uniform(seed, user, category, seq, F.lit("sunday")) < 0.3)
    return F.when(move, F.date_add(d, 1)).otherwise(d)


def generate_labelled(households: DataFrame, sizes: DataFrame, interview_map: dict, diary_map: dict, diary_factor: float,
                      year: int = 2023, seed: int = 42) -> DataFrame:
    """Labelled transactions for all interview households, with diary
    categories taken from a matched diary donor."""
    users = sample_households(households, households.count(), seed)
    donors = match_households(households, seed)
    spend = survey_category_spend(households, interview_map, diary_map, diary_factor)
    own = users.join(spend.where(F.col("survey") == "interview"), "newid").select("user_id", "newid", "category", "spend_usd")
    donated = users.join(donors, "newid").join(
        spend.where(F.col("survey") == "diary").select(F.col("newid").alias("diary_newid"), "category", "spend_usd"),
        "diary_newid",
    ).select("user_id", "newid", "category", "spend_usd", F.lit("diary").alias("survey_source"))
    totals = own.withColumn("survey_source", F.lit("interview")).unionByName(donated)
    parts = disaggregate(totals.select(F.concat_ws("|", "user_id", "newid").alias("newid"), "category", "spend_usd"), sizes, seed)
    parts = parts.select(
        F.split("newid", r"\|").getItem(0).alias("user_id"), F.split("newid", r"\|").getItem(1).alias("newid"),
        "category", "seq", "amount_usd",
    ).join(totals.select("user_id", "newid", "category", "survey_source"), ["user_id", "newid", "category"])
    info = households.dropDuplicates(["newid"]).select("newid", "fam_size", "childage")
    rows = parts.join(donors.select("newid", "diary_newid"), "newid", "left").join(info, "newid", "left")
    date = purchase_date(year, F.col("user_id"), F.col("category"), F.col("seq"), seed)
    return rows.select(
        F.concat(F.lit("txn_"), F.substring(F.md5(F.concat_ws("|", "user_id", "category", F.col("seq").cast("string"))), 1, 12)).alias("transaction_id"),
        "user_id", "newid", "diary_newid", "survey_source",
        merchant_name(F.col("user_id"), F.col("category"), F.col("seq"), seed).alias("payee"),
        F.bround("amount_usd", 2).alias("amount_usd"), date.alias("date"), F.date_format(date, "EEEE").alias("day_of_week"),
        "category", F.col("fam_size").alias("family_size"), (F.coalesce("childage", F.lit(0)) > 0).alias("has_children"),
    )
