"""Bank feeds read by a table of profiles: a bank with quirks needs a row, not code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import empty_to_null, trim_ws

# Transaction fields in order of preference where a profile names none.
DATE_FIELDS = ["bookingDate", "bookingDateTime", "valueDate", "valueDateTime"]
NOTES_FIELDS = ["remittanceInformationUnstructured"]
ID_FIELD = "transactionId"

PROFILE_SCHEMA = (
    "date_fields array<string>, notes_fields array<string>, payee_pattern string, id_field string, "
    "id_pattern string, flip_sign boolean, skip_pending boolean"
)
# Any field may be named by a profile, so a transaction is a map; nested values stay JSON text.
FEED_SCHEMA = "transactions struct<booked:array<map<string,string>>, pending:array<map<string,string>>>"


def _filled(field: Column | str) -> Column:
    return empty_to_null(F.try_element_at("t", F.lit(field) if isinstance(field, str) else field))


def _first_filled(fields: Column) -> Column:
    values = F.transform(fields, lambda f: _filled(f))
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))


def apply_bank_profiles(documents: DataFrame) -> DataFrame:
    """Importable rows from the feeds among ``documents``, each read by its bank's profile.

    ``position`` counts within the feed's booked or pending list.  Rows without
    a date are left out, and pending ones where the profile says so.  Banks
    without a profile, and null settings, get the defaults above.
    """
    profiles = documents.where(F.col("kind") == "profile").select(
        F.col("id").alias("origin"), F.from_json("content", PROFILE_SCHEMA).alias("p"))
    feeds = documents.where(F.col("kind") == "feed").select(
        F.col("id").alias("feed_id"), "origin", "budget_id", "account", F.from_json("content", FEED_SCHEMA).alias("f"))
    lists = F.array(*[
        F.struct(F.lit(booked).alias("booked"), F.col(f"f.transactions.{name}").alias("items"))
        for name, booked in (("booked", True), ("pending", False))
    ])
    rows = feeds.join(profiles, "origin", "left").withColumn("l", F.explode(lists)).select(
        "feed_id", "budget_id", "account", "p", "l.booked", F.posexplode("l.items").alias("n", "t")
    ).where(F.col("booked") | ~F.coalesce("p.skip_pending", F.lit(False)))

    def setting(name: str, default: list[str]) -> Column:
        return F.coalesce(f"p.{name}", F.array(*[F.lit(x) for x in default]))

    day = F.try_to_date(F.substring(_first_filled(setting("date_fields", DATE_FIELDS)), 1, 10), "yyyy-MM-dd")
    sent = F.get_json_object(F.try_element_at("t", F.lit("transactionAmount")), "$.amount").try_cast("decimal(30,6)")
    cents = F.round(sent * 100).cast("bigint")
    text = _filled("remittanceInformationUnstructured")
    rows = rows.withColumns({"date": day, "_sent": sent, "_text": text})
    named = F.expr("nullif(regexp_extract(_text, p.payee_pattern, 1), '')")
    incoming = F.coalesce(F.col("_sent") >= 0, F.lit(False))
    debtor, creditor = _filled("debtorName"), _filled("creditorName")
    payee = F.coalesce(
        F.when(incoming, debtor).otherwise(creditor), named, F.when(incoming, creditor).otherwise(debtor),
        F.col("_text"), _filled("additionalInformation"),
    )
    bank_id = _filled(F.coalesce("p.id_field", F.lit(ID_FIELD)))
    return rows.where(F.col("date").isNotNull()).select(
        "feed_id", "booked", (F.col("n") + 1).alias("position"), "budget_id", "account", "date",
        F.when(F.coalesce("p.flip_sign", F.lit(False)), -cents).otherwise(cents).alias("amount"),
        F.lower(trim_ws(payee)).alias("payee_key"), _first_filled(setting("notes_fields", NOTES_FIELDS)).alias("notes"),
        F.when(F.col("p.id_pattern").isNull() | F.regexp_like(bank_id, F.col("p.id_pattern")), bank_id).alias("imported_id"),
    )
