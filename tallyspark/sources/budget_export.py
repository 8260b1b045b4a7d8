"""Third-party budget-app exports (JSON) converted into ledger tables.

An export holds one budget: accounts, payees, category groups and
categories, monthly budget cells, transactions with their split
subtransactions, all amounts in milliunits.  Every export file is one JSON
document read with ``spark.read.json``; each list is exploded and converted
with column expressions, so many budgets convert in parallel.  Deleted
records are dropped, milliunits become cents by rounding ``x / 10`` half
up, cleared states become the two ledger flags, and a transaction with
subtransactions becomes a split parent with one child per subtransaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCOUNT = "id string, name string, on_budget boolean, closed boolean, deleted boolean"
PAYEE = "id string, name string, transfer_account_id string, deleted boolean"
GROUP = "id string, name string, hidden boolean, deleted boolean"
CATEGORY = "id string, category_group_id string, name string, hidden boolean, deleted boolean"
CELL = "category_id string, budgeted long"
MONTH = f"month string, categories array<struct<{CELL}>>"
TRANSACTION = (
    "id string, date string, amount long, memo string, cleared string, account_id string, payee_id string, "
    "category_id string, transfer_transaction_id string, import_id string, deleted boolean"
)
SUB = "id string, transaction_id string, amount long, memo string, payee_id string, category_id string, deleted boolean"
EXPORT_SCHEMA = (
    f"budget struct<id:string, accounts:array<struct<{ACCOUNT}>>, payees:array<struct<{PAYEE}>>, "
    f"category_groups:array<struct<{GROUP}>>, categories:array<struct<{CATEGORY}>>, months:array<struct<{MONTH}>>, "
    f"transactions:array<struct<{TRANSACTION}>>, subtransactions:array<struct<{SUB}>>>"
)
# Groups whose categories get no budget cells.
UNBUDGETED_GROUPS = ["Internal Master Category", "Credit Card Payments"]


def cents(milliunits: Column) -> Column:
    """Milliunits to cents, halves rounded up."""
    return F.floor(milliunits / 10.0 + 0.5).cast("bigint")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).json(folder)


def _items(exports: DataFrame, field: str) -> DataFrame:
    """The live (not deleted) records of one list of every export."""
    return exports.select(F.col("budget.id").alias("budget_id"), F.explode(f"budget.{field}").alias("x")).select(
        "budget_id", "x.*"
    ).where(~F.coalesce(F.col("deleted"), F.lit(False)))


def convert_accounts(exports: DataFrame) -> DataFrame:
    a = _items(exports, "accounts")
    return a.select("id", "budget_id", "name", (~F.coalesce("on_budget", F.lit(True))).alias("offbudget"),
                    F.coalesce("closed", F.lit(False)).alias("closed"), F.lit(False).alias("tombstone"))


def convert_categories(exports: DataFrame) -> DataFrame:
    groups = _items(exports, "category_groups").select(
        "budget_id", F.col("id").alias("group_id"), F.col("name").alias("group_name"), F.col("hidden").alias("group_hidden")
    )
    cats = _items(exports, "categories").withColumnRenamed("budget_id", "_b").join(
        groups, (F.col("_b") == F.col("budget_id")) & (F.col("category_group_id") == F.col("group_id"))
    )
    return cats.select(
        "id", "budget_id", "name", F.coalesce("hidden", F.lit(False)).alias("hidden"), "group_id", "group_name",
        F.coalesce("group_hidden", F.lit(False)).alias("group_hidden"), F.lit(False).alias("tombstone"),
    )


def convert_budget_months(exports: DataFrame, categories: DataFrame) -> DataFrame:
    months = exports.select(F.col("budget.id").alias("budget_id"), F.explode("budget.months").alias("m")).select(
        "budget_id", F.to_date("m.month").alias("month"), F.explode("m.categories").alias("c")
    )
    budgeted = categories.where(~F.col("group_name").isin(*UNBUDGETED_GROUPS)).select("budget_id", F.col("id").alias("category"))
    return months.select("budget_id", "month", F.col("c.category_id").alias("category"), cents(F.col("c.budgeted")).alias("amount")).join(
        budgeted, ["budget_id", "category"], "left_semi"
    ).select(
        F.concat(F.date_format("month", "yyyyMM"), F.col("category")).alias("id"), "budget_id", "month", "category", "amount"
    )


def convert_transactions(exports: DataFrame) -> DataFrame:
    """Ledger rows: plain transactions, split parents and their children."""
    tx = _items(exports, "transactions")
    subs = _items(exports, "subtransactions")
    has_subs = subs.select("budget_id", F.col("transaction_id").alias("id")).distinct().withColumn("_split", F.lit(True))
    tx = tx.join(has_subs, ["budget_id", "id"], "left")
    split = F.coalesce("_split", F.lit(False))
    cleared = F.col("cleared").isin("cleared", "reconciled")
    reconciled = F.col("cleared") == "reconciled"
    top = tx.select(
        "id", "budget_id", split.alias("is_parent"), F.lit(False).alias("is_child"), F.lit(None).cast("string").alias("parent_id"),
        F.col("account_id").alias("account"), F.when(split, F.lit(None)).otherwise(F.col("category_id")).alias("category"),
        cents(F.col("amount")).alias("amount"), F.col("payee_id").alias("payee"), F.col("memo").alias("notes"),
        F.to_date("date").alias("date"), F.col("import_id").alias("imported_id"), F.col("transfer_transaction_id").alias("transfer_id"),
        cleared.alias("cleared"), reconciled.alias("reconciled"),
    )
    parent = tx.select("budget_id", F.col("id").alias("transaction_id"), "account_id", "date", "payee_id", "cleared")
    kids = subs.join(parent, ["budget_id", "transaction_id"]).select(
        "id", "budget_id", F.lit(False).alias("is_parent"), F.lit(True).alias("is_child"), F.col("transaction_id").alias("parent_id"),
        F.col("account_id").alias("account"), F.col("category_id").alias("category"), cents(F.col("amount")).alias("amount"),
        F.coalesce(subs["payee_id"], parent["payee_id"]).alias("payee"), F.col("memo").alias("notes"),
        F.to_date("date").alias("date"), F.lit(None).cast("string").alias("imported_id"), F.lit(None).cast("string").alias("transfer_id"),
        F.col("cleared").isin("cleared", "reconciled").alias("cleared"), (F.col("cleared") == "reconciled").alias("reconciled"),
    )
    return top.unionByName(kids)
