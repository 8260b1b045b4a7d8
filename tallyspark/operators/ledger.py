"""Core ledger operators: which rows count, id redirects and row-level views.

Every ledger table carries ``budget_id``; it is part of every join key, group
key and window partition, so one job serves many budgets at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import MIN_LEDGER_DATE

LEDGER_FLAGS = ["is_parent", "is_child", "starting_balance_flag", "cleared", "reconciled"]

LIVE_COLUMNS = [
    "budget_id", "id", "is_parent", "is_child", "parent_id", "account", "category",
    "amount", "payee", "notes", "date", "imported_id", "imported_payee",
    "starting_balance_flag", "transfer_id", "sort_order", "cleared", "reconciled", "schedule",
]

LEDGER_COLUMNS = [
    "id", "budget_id", "is_parent", "is_child", "parent_id", "account", "category",
    "amount", "payee", "notes", "date", "imported_id", "error", "imported_payee",
    "starting_balance_flag", "transfer_id", "sort_order", "cleared", "reconciled",
    "tombstone", "schedule",
]


def flag(col: str | Column) -> Column:
    """A stored boolean: null reads back as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def not_true(col: str) -> Column:
    return ~flag(col)


def _kept_rows(raw: DataFrame) -> DataFrame:
    return raw.where(
        not_true("tombstone")
        & F.col("date").isNotNull()
        & F.col("account").isNotNull()
        & (F.col("date") >= F.lit(MIN_LEDGER_DATE))
    )


def live_ledger(raw: DataFrame) -> DataFrame:
    """Ledger rows that count.

    Drops tombstones, rows without date or account, dates before 1995 and
    split children whose parent is not itself kept.  Null flags become false,
    a null amount 0, and parents lose their category.
    """
    kept = _kept_rows(raw)
    top = kept.where(not_true("is_child"))
    children = kept.where(flag("is_child"))
    # Only the keys of kept rows are shuffled for the parent check; rows
    # that are not split children never enter the join.
    kept_keys = kept.select("budget_id", F.col("id").alias("parent_id"))
    live_children = children.join(kept_keys, ["budget_id", "parent_id"], "left_semi")
    rows = top.unionByName(live_children)
    return rows.select(
        "budget_id", "id",
        *[flag(c).alias(c) for c in ("is_parent", "is_child")],
        "parent_id", "account",
        F.when(flag("is_parent"), F.lit(None).cast("string")).otherwise(F.col("category")).alias("category"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"),
        "payee", "notes", "date", "imported_id", "imported_payee",
        flag("starting_balance_flag").alias("starting_balance_flag"),
        "transfer_id", "sort_order",
        flag("cleared").alias("cleared"),
        flag("reconciled").alias("reconciled"),
        "schedule",
    )


def one_hop_redirects(dim: DataFrame) -> DataFrame:
    """Map each id to its merge target when that target is a live row.

    Output ``(budget_id, id, resolved)``; ``resolved`` is null when the
    mapping is missing or the target row is missing or deleted.  Redirects
    are followed one hop only.
    """
    src = dim.select("budget_id", "id", "target_id")
    live_targets = dim.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("target_id"), F.col("id").alias("resolved")
    )
    return src.join(live_targets, ["budget_id", "target_id"], "left").select(
        "budget_id", "id", "resolved"
    )


def resolve_ledger(live: DataFrame, payees: DataFrame, categories: DataFrame) -> DataFrame:
    """Redirect merged payees and categories and null dangling references.

    The redirect maps are built on the dimension tables first, so the fact
    table takes exactly one left join per dimension; adaptive execution
    broadcasts a map when its measured size is small and splits skewed
    payee keys otherwise.
    """
    pmap = one_hop_redirects(payees).select(
        "budget_id", F.col("id").alias("payee"), F.col("resolved").alias("_payee")
    )
    cmap = one_hop_redirects(categories).select(
        "budget_id", F.col("id").alias("category"), F.col("resolved").alias("_category")
    )
    out = live.join(pmap, ["budget_id", "payee"], "left").join(cmap, ["budget_id", "category"], "left")
    return out.withColumns({"payee": F.col("_payee"), "category": F.col("_category")}).select(
        *live.columns
    )


def split_view(tx: DataFrame, mode: str = "inline") -> DataFrame:
    """Split handling: 'inline' drops parents, 'none' drops children, 'all' keeps both."""
    if mode == "inline":
        return tx.where(~F.col("is_parent"))
    if mode == "none":
        return tx.where(~F.col("is_child"))
    if mode == "all":
        return tx
    raise ValueError(f"unknown split mode {mode!r}")


def on_budget_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts rows whose offbudget flag is not true: ``(budget_id, account)``."""
    return accounts.where(not_true("offbudget")).select(
        "budget_id", F.col("id").alias("account")
    ).distinct()


def transfer_payees(payees: DataFrame) -> DataFrame:
    """Payees standing for a transfer: ``(budget_id, payee, transfer_acct)``."""
    return payees.where(F.col("transfer_acct").isNotNull()).select(
        "budget_id", F.col("id").alias("payee"), "transfer_acct"
    )


def with_transfer_flags(tx: DataFrame, payees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``is_transfer`` (payee is a transfer payee) and ``on_budget_transfer``
    (the transfer's other account is an on-budget accounts row)."""
    tp = transfer_payees(payees)
    onb = on_budget_accounts(accounts).select(
        "budget_id", F.col("account").alias("transfer_acct"), F.lit(True).alias("_other_on")
    )
    tp = tp.join(onb, ["budget_id", "transfer_acct"], "left").select(
        "budget_id", "payee", F.lit(True).alias("is_transfer"),
        flag("_other_on").alias("on_budget_transfer"),
    )
    return tx.join(tp, ["budget_id", "payee"], "left").withColumns(
        {"is_transfer": flag("is_transfer"), "on_budget_transfer": flag("on_budget_transfer")}
    )


def live_expense_categories(categories: DataFrame) -> DataFrame:
    return categories.where(
        not_true("tombstone") & not_true("is_income") & not_true("group_is_income")
    )


def is_income_category(categories: DataFrame) -> Column:
    return flag("is_income") | flag("group_is_income")
