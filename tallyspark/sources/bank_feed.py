"""Saved bank-feed payloads (JSON) turned into statement lines.

A payload holds an account's booked and pending transactions.  Each
transaction is dated by its booking date, else its value date, else
dropped; the payee is the creditor of an outflow or the debtor of an
inflow, else the start of the remittance text, with account numbers
(IBAN-like runs) masked, then title-cased.  Reading is ``spark.read.json`` over the
folder, so payloads of many accounts are normalized in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TX_FIELDS = (
    "transactionId string, bookingDate string, valueDate string, "
    "transactionAmount struct<amount:string,currency:string>, creditorName string, debtorName string, "
    "creditorAccount struct<iban:string>, debtorAccount struct<iban:string>, "
    "remittanceInformationUnstructured string"
)
FEED_SCHEMA = (
    f"budget_id string, account string, transactions struct<booked:array<struct<{TX_FIELDS}>>, "
    f"pending:array<struct<{TX_FIELDS}>>>, "
    "balances array<struct<balanceType:string,balanceAmount:struct<amount:string,currency:string>>>"
)
# Reported balance types, most trusted first.
BALANCE_TYPES = [
    "closingBooked", "expected", "forwardAvailable", "interimAvailable", "interimBooked", "nonInvoiced", "openingBooked",
]
IBAN = r"\b([A-Z]{2}[0-9]{2})[A-Z0-9]{6,26}([A-Z0-9]{4})\b"


def mask_iban(text: Column) -> Column:
    """Keep the country, check digits and last four characters of account numbers."""
    return F.regexp_replace(text, IBAN, "$1 XXX $2")


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).json(folder)


def normalize_feed(feeds: DataFrame, include_pending: bool = False) -> DataFrame:
    """Statement lines ``(budget_id, account, imported_id, date, amount_text,
    payee_name, notes, pending)`` from feed payloads."""
    booked = feeds.select("budget_id", "account", F.posexplode("transactions.booked").alias("position", "t"), F.lit(False).alias("pending"))
    parts = booked
    if include_pending:
        parts = parts.unionByName(
            feeds.select("budget_id", "account", F.posexplode("transactions.pending").alias("position", "t"), F.lit(True).alias("pending"))
        )
    t = parts.select("budget_id", "account", (F.col("position") + 1).cast("int").alias("position"), "pending", "t.*")
    date = F.coalesce(F.to_date("bookingDate"), F.to_date("valueDate"))
    amount = F.col("transactionAmount.amount")
    outflow = amount.startswith("-")
    remittance = F.trim(F.col("remittanceInformationUnstructured"))
    party = F.when(outflow, F.col("creditorName")).otherwise(F.col("debtorName"))
    payee = F.coalesce(F.nullif(F.trim(party), F.lit("")), F.nullif(F.split(remittance, r"\s{2,}|;").getItem(0), F.lit("")))
    return t.where(date.isNotNull()).select(
        "budget_id", "account", "position", F.col("transactionId").alias("imported_id"), date.alias("date"),
        amount.alias("amount_text"), F.initcap(F.lower(mask_iban(payee))).alias("payee_name"),
        F.nullif(remittance, F.lit("")).alias("notes"), "pending",
    )


def _cents(text: Column) -> Column:
    return F.floor(text.try_cast("decimal(38,9)") * 100 + F.lit(0.5)).cast("bigint")


def opening_balances(feeds: DataFrame) -> DataFrame:
    """One opening-balance row per account: the most trusted reported
    balance minus every downloaded booked amount, dated at the oldest
    transaction.  ``(budget_id, account, date, amount)`` in cents."""
    rank = F.coalesce(*[F.when(F.col("b.balanceType") == t, F.lit(i)) for i, t in enumerate(BALANCE_TYPES)])
    reported = (
        feeds.select("budget_id", "account", F.explode("balances").alias("b"))
        .withColumn("_rank", rank)
        .where(F.col("_rank").isNotNull())
        .groupBy("budget_id", "account")
        .agg(F.min_by(_cents(F.col("b.balanceAmount.amount")), "_rank").alias("_reported"))
    )
    booked = feeds.select("budget_id", "account", F.explode("transactions.booked").alias("t"))
    moved = booked.groupBy("budget_id", "account").agg(
        F.sum(_cents(F.col("t.transactionAmount.amount"))).alias("_moved"),
        F.min(F.coalesce(F.to_date("t.bookingDate"), F.to_date("t.valueDate"))).alias("date"),
    )
    return reported.join(moved, ["budget_id", "account"], "left").select(
        "budget_id", "account", "date",
        (F.col("_reported") - F.coalesce("_moved", F.lit(0))).alias("amount"),
    )
