"""Ledger maintenance: duplicate merges, account closing, recurrence backdating.

Each operation takes a snapshot plus the rows it acts on and returns the
changes to apply, computed with joins on ``(budget, id)`` or on date blocks,
so no step compares a row with more than its few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.imports import derived_id
from tallyspark.operators.ledger import flag, not_true

MERGE_FIELDS = ["payee", "category", "notes", "imported_id", "imported_payee", "schedule"]


def duplicate_pairs(live: DataFrame, days: int = 3) -> DataFrame:
    """Likely duplicates: top-level rows of one account with the same amount
    within ``days`` days where exactly one came from a bank import.  Each
    manual row pairs with at most one imported row and the other way round,
    nearest date first.  Output ``(budget_id, a_id, b_id)``."""
    block = days + 1
    day = F.datediff(F.col("date"), F.lit("1970-01-01"))
    rows = live.where(~F.col("is_parent") & ~F.col("is_child") & (F.col("amount") != 0))
    imported = rows.where(F.col("imported_id").isNotNull()).select(
        "budget_id", "account", "amount", F.col("id").alias("b_id"), F.col("date").alias("_bd"),
        F.floor(day / block).alias("_blk"),
    )
    manual = rows.where(F.col("imported_id").isNull()).select(
        "budget_id", "account", "amount", F.col("id").alias("a_id"), F.col("date").alias("_ad"),
        F.explode(F.array(*[F.floor(day / block) + k for k in (-1, 0, 1)])).alias("_blk"),
    )
    pairs = manual.join(imported, ["budget_id", "account", "amount", "_blk"]).withColumn(
        "_gap", F.abs(F.datediff("_ad", "_bd"))
    ).where(F.col("_gap") <= days)
    by_a = Window.partitionBy("budget_id", "a_id").orderBy("_gap", "b_id")
    by_b = Window.partitionBy("budget_id", "b_id").orderBy("_gap", "a_id")
    best = pairs.withColumn("_ra", F.row_number().over(by_a)).where(F.col("_ra") == 1)
    best = best.withColumn("_rb", F.row_number().over(by_b)).where(F.col("_rb") == 1)
    return best.select("budget_id", "a_id", "b_id")


def merge_duplicates(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Merge each pair ``(a_id, b_id)`` of rows with equal amounts.

    The row with a bank import id is kept, else the one with a raw bank
    payee, else the earlier one (a tie keeps the second); its blank fields
    are filled from the other, which is deleted.  Output: the kept row's id,
    the deleted id and the merged fields.
    """
    cols = ["id", "amount", "date", *MERGE_FIELDS]
    a = ledger.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = ledger.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    p = pairs.select("budget_id", F.col("a_id").alias("_pa"), F.col("b_id").alias("_pb"))
    t = p.join(a, F.col("_pa") == F.col("a_id")).join(b, F.col("_pb") == F.col("b_id"))
    t = t.where(F.col("a_amount") == F.col("b_amount"))
    keep_b = (
        F.when(F.col("a_imported_id").isNotNull() != F.col("b_imported_id").isNotNull(), F.col("b_imported_id").isNotNull())
        .when(F.col("a_imported_payee").isNotNull() != F.col("b_imported_payee").isNotNull(), F.col("b_imported_payee").isNotNull())
        .otherwise(F.col("b_date") <= F.col("a_date"))
    )
    t = t.withColumn("_keep_b", keep_b)

    def pick(side_keep: str, side_drop: str, c: str):
        return F.coalesce(F.nullif(F.col(f"{side_keep}_{c}"), F.lit("")), F.col(f"{side_drop}_{c}"))

    return t.select(
        "budget_id",
        F.when(F.col("_keep_b"), F.col("b_id")).otherwise(F.col("a_id")).alias("kept_id"),
        F.when(F.col("_keep_b"), F.col("a_id")).otherwise(F.col("b_id")).alias("deleted_id"),
        *[F.when(F.col("_keep_b"), pick("b", "a", c)).otherwise(pick("a", "b", c)).alias(c) for c in MERGE_FIELDS],
    )


def close_accounts(accounts: DataFrame, live: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """Changes that close the requested accounts.

    An account without live rows is deleted.  One with a remaining balance
    gets a row moving the balance to the budget's first open on-budget
    account (by sort order) and a mirror row there; with ``force`` the
    account's rows are deleted instead and their transfer mirrors unlinked.
    Output ``(budget_id, account, action, row_id, amount, target_account)``.
    """
    bal = live.where(~F.col("is_parent")).groupBy("budget_id", "account").agg(
        F.sum("amount").alias("_balance"), F.count(F.lit(1)).alias("_rows")
    )
    targets = accounts.where(not_true("closed") & not_true("offbudget") & not_true("tombstone"))
    w = Window.partitionBy("budget_id").orderBy(F.col("sort_order").asc_nulls_last(), "id")
    first_open = targets.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "budget_id", F.col("id").alias("target_account")
    )
    r = requests.join(bal, ["budget_id", "account"], "left").join(first_open, "budget_id", "left")
    empty = F.coalesce("_rows", F.lit(0)) == 0
    forced = flag("force")
    base = r.select(
        "budget_id", "account", "target_account", F.coalesce("_balance", F.lit(0)).alias("_balance"),
        F.when(empty, F.lit("delete_account")).when(forced, F.lit("delete_rows"))
        .when(F.coalesce("_balance", F.lit(0)) != 0, F.lit("transfer_out")).otherwise(F.lit("close")).alias("action"),
    )
    moves = base.where(F.col("action") == "transfer_out")
    out_rows = moves.select(
        "budget_id", "account", "action", derived_id("close-", F.col("account"), F.lit(str(as_of))).alias("row_id"),
        (-F.col("_balance")).alias("amount"), "target_account",
    )
    in_rows = moves.select(
        "budget_id", F.col("target_account").alias("account"), F.lit("transfer_in").alias("action"),
        derived_id("close-in-", F.col("account"), F.lit(str(as_of))).alias("row_id"), F.col("_balance").alias("amount"),
        F.col("account").alias("target_account"),
    )
    dropped = base.where(F.col("action") == "delete_rows").join(
        live.select("budget_id", "account", F.col("id").alias("row_id"), "transfer_id"), ["budget_id", "account"]
    )
    unlinks = dropped.where(F.col("transfer_id").isNotNull()).select(
        "budget_id", F.lit(None).cast("string").alias("account"), F.lit("unlink_mirror").alias("action"),
        F.col("transfer_id").alias("row_id"), F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("string").alias("target_account"),
    )
    deletes = dropped.select(
        "budget_id", "account", F.lit("delete_row").alias("action"), "row_id", F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("string").alias("target_account"),
    )
    simple = base.where(F.col("action").isin("delete_account", "close")).select(
        "budget_id", "account", "action", F.lit(None).cast("string").alias("row_id"), F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("string").alias("target_account"),
    )
    return simple.unionByName(out_rows).unionByName(in_rows).unionByName(deletes).unionByName(unlinks)


def reconcile_statements(live: DataFrame, statements: DataFrame) -> DataFrame:
    """Compare statement closing balances with the ledger's cleared sums.

    ``statements`` has ``(budget_id, account, statement_date, closing_balance)``.
    The cleared sum covers the account's cleared rows dated up to the
    statement date.  A zero difference locks those rows (they become
    reconciled); otherwise an adjustment row for the difference is proposed.
    Output per statement: ``(budget_id, account, statement_date,
    closing_balance, cleared_balance, difference, action, rows_locked,
    adjustment_id)``.
    """
    rows = live.where(~F.col("is_parent") & F.col("cleared"))
    s = statements.select("budget_id", "account", "statement_date", "closing_balance")
    # Cleared sums per account and day, then a running total per account:
    # the join below meets one row per statement and day, not every ledger row.
    daily = rows.groupBy("budget_id", "account", "date").agg(F.sum("amount").alias("_d"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("budget_id", "account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "budget_id", "account", "date", F.sum("_d").over(w).alias("_cum"), F.sum("_n").over(w).alias("_cum_n")
    )
    at = s.join(running, ["budget_id", "account"], "left").where(
        F.col("date").isNull() | (F.col("date") <= F.col("statement_date"))
    )
    latest = at.groupBy("budget_id", "account", "statement_date", "closing_balance").agg(
        F.max_by("_cum", "date").alias("_cleared"), F.max_by("_cum_n", "date").alias("_rows")
    )
    cleared = F.coalesce("_cleared", F.lit(0)).cast("bigint")
    diff = (F.col("closing_balance") - cleared).cast("bigint")
    return latest.select(
        "budget_id", "account", "statement_date", "closing_balance", cleared.alias("cleared_balance"), diff.alias("difference"),
        F.when(diff == 0, F.lit("lock")).otherwise(F.lit("adjust")).alias("action"),
        F.when(diff == 0, F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_locked"),
        F.when(diff != 0, derived_id("recon-", F.col("account"), F.col("statement_date").cast("string"))).alias("adjustment_id"),
    )
