"""Ledger views built on the live ledger: balances, registers, audits, tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import lit_date, month_start
from tallyspark.functions.text import fold_text, note_tags, trim_ws
from tallyspark.operators.ledger import flag, not_true, on_budget_accounts, with_transfer_flags
from tallyspark.session import cut_lineage


def account_balances(live: DataFrame, accounts: DataFrame) -> DataFrame:
    """Total, cleared and uncleared balance and row count of every account.

    Aggregates the ledger first, then meets the accounts table; accounts
    without rows get zeros, rows of unknown accounts are ignored.
    """
    agg = (
        live.where(~F.col("is_parent"))
        .groupBy("budget_id", "account")
        .agg(
            F.sum("amount").alias("balance"),
            F.sum(F.when(F.col("cleared"), F.col("amount")).otherwise(0)).alias("cleared"),
            F.sum(F.when(~F.col("cleared"), F.col("amount")).otherwise(0)).alias("uncleared"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    accts = accounts.select("budget_id", F.col("id").alias("account")).distinct()
    return accts.join(agg, ["budget_id", "account"], "left").select(
        "budget_id", "account",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("balance", "cleared", "uncleared", "n_rows")],
    )


def running_balance(live: DataFrame) -> DataFrame:
    """Register view with the account balance before and after every row.

    Register order is date, starting balance first, sort order (null
    lowest), then id descending.  A running total over a whole account
    would put one busy account into one task, so the sum is computed in two
    levels: month totals per account (small) give each month's opening
    offset, and the running sum restarts inside every account-month.
    """
    rows = live.where(~F.col("is_parent")).withColumn("_m", month_start("date"))
    keys = ["budget_id", "account"]
    month_tot = rows.groupBy(*keys, "_m").agg(
        F.sum("amount").alias("_m_amount"), F.count(F.lit(1)).alias("_m_rows")
    )
    wm = Window.partitionBy(*keys).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    offsets = month_tot.select(
        *keys, "_m",
        F.coalesce(F.sum("_m_amount").over(wm), F.lit(0)).alias("_off_amount"),
        F.coalesce(F.sum("_m_rows").over(wm), F.lit(0)).alias("_off_rows"),
    )
    order = [
        F.col("date").asc(),
        F.col("starting_balance_flag").desc(),
        F.col("sort_order").asc_nulls_first(),
        F.col("id").desc(),
    ]
    w = Window.partitionBy(*keys, "_m").orderBy(*order)
    inner = rows.select(
        "budget_id", "id", "account", "date", "amount", "_m",
        F.row_number().over(w).alias("_rn"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
    )
    out = inner.join(offsets, [*keys, "_m"])
    after = F.col("_off_amount") + F.col("_run")
    return out.select(
        "budget_id", "id", "account", "date", "amount",
        (F.col("_off_rows") + F.col("_rn")).cast("bigint").alias("register_pos"),
        (after - F.col("amount")).cast("bigint").alias("balance_before"),
        after.cast("bigint").alias("balance_after"),
    )


def audit_splits(live: DataFrame) -> DataFrame:
    """Split parents whose live children do not add up to the parent amount."""
    kids = (
        live.where(F.col("is_child"))
        .groupBy("budget_id", "parent_id")
        .agg(F.sum("amount").alias("children_sum"), F.count(F.lit(1)).alias("n_children"))
    )
    parents = live.where(F.col("is_parent")).select(
        "budget_id", F.col("id").alias("parent_id"), "amount"
    )
    out = parents.join(kids, ["budget_id", "parent_id"], "left").select(
        "budget_id", "parent_id", "amount",
        F.coalesce("children_sum", F.lit(0)).cast("bigint").alias("children_sum"),
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
    )
    out = out.withColumn("difference", (F.col("amount") - F.col("children_sum")).cast("bigint"))
    return out.where(F.col("difference") != 0).select(
        "budget_id", "parent_id", "amount", "children_sum", "difference", "n_children"
    )


def repair_ledger(raw: DataFrame, accounts: DataFrame, materialize=None) -> tuple[DataFrame, DataFrame]:
    """Find and fix six kinds of split and transfer damage.

    ``materialize`` (for example a checkpoint) is applied to the flagged rows
    that both results share.  Returns ``(repaired, report)``: the whole ledger
    with its damage fixed, rows deleted earlier as they were, and per-budget
    counts of each fix.
    """
    rows = raw.where(not_true("tombstone")).withColumns(
        {c: flag(c) for c in ("is_parent", "is_child", "cleared")}
    )
    parent = rows.select(
        "budget_id",
        F.col("id").alias("parent_id"),
        F.col("payee").alias("_p_payee"),
        F.col("cleared").alias("_p_cleared"),
        F.lit(True).alias("_p_exists"),
    )
    kid_sums = (
        rows.where(F.col("is_child"))
        .groupBy("budget_id", F.col("parent_id").alias("id"))
        .agg(F.sum("amount").alias("_kids_sum"))
    )
    offb = accounts.select(
        "budget_id", F.col("id").alias("account"), flag("offbudget").alias("_offb")
    )
    # A missing accounts row counts as on-budget, like a null flag.
    mirror = rows.join(offb, ["budget_id", "account"], "left").select(
        "budget_id", F.col("id").alias("transfer_id"), flag("_offb").alias("_m_offb")
    )
    t = (
        rows.join(parent, ["budget_id", "parent_id"], "left")
        .join(kid_sums, ["budget_id", "id"], "left")
        .join(offb, ["budget_id", "account"], "left")
        .join(mirror, ["budget_id", "transfer_id"], "left")
    )
    is_child = F.col("is_child")
    t = t.withColumns(
        {
            "_blank_child_payee": is_child & F.col("payee").isNull() & F.col("_p_payee").isNotNull(),
            "_child_cleared_mismatch": is_child
            & F.col("_p_exists").isNotNull()
            & (F.col("cleared") != F.col("_p_cleared")),
            "_orphan_child": is_child & F.col("_p_exists").isNull(),
            "_same_side_transfer": F.col("transfer_id").isNotNull()
            & F.col("category").isNotNull()
            & F.col("_m_offb").isNotNull()
            & (flag("_offb") == F.col("_m_offb")),
            "_stale_error": F.col("is_parent")
            & F.col("error").isNotNull()
            & (F.coalesce("_kids_sum", F.lit(0)) == F.col("amount")),
            "_categorized_parent": F.col("is_parent") & F.col("category").isNotNull(),
        }
    )
    # Both outputs come from the flagged rows; a caller that needs both can
    # have them computed once.
    if materialize is not None:
        t = materialize(t)
    report = t.groupBy("budget_id").agg(
        *[
            F.count_if(F.col(f"_{name}")).alias(alias)
            for name, alias in [
                ("blank_child_payee", "blank_child_payee"),
                ("child_cleared_mismatch", "child_cleared_mismatch"),
                ("orphan_child", "orphan_children"),
                ("same_side_transfer", "categorized_same_side_transfers"),
                ("stale_error", "stale_errors"),
                ("categorized_parent", "categorized_parents"),
            ]
        ]
    )
    repaired = t.withColumns(
        {
            "payee": F.when(F.col("_blank_child_payee"), F.col("_p_payee")).otherwise(F.col("payee")),
            "cleared": F.when(F.col("_child_cleared_mismatch"), F.col("_p_cleared")).otherwise(
                F.col("cleared")
            ),
            "tombstone": F.col("_orphan_child"),
            "category": F.when(
                F.col("_same_side_transfer") | F.col("_categorized_parent"), F.lit(None)
            ).otherwise(F.col("category")),
            "error": F.when(F.col("_stale_error"), F.lit(None)).otherwise(F.col("error")),
        }
    ).select(*raw.columns)
    return repaired.unionByName(raw.where(flag("tombstone"))), report


def transfer_check(live: DataFrame) -> DataFrame:
    """Transfer rows whose mirror is missing, not linked back, in the same
    account or not of the opposite amount."""
    mirrors = live.select(
        "budget_id",
        F.col("id").alias("transfer_id"),
        F.col("transfer_id").alias("_m_transfer"),
        F.col("account").alias("_m_account"),
        F.col("amount").alias("_m_amount"),
        F.lit(True).alias("_m_exists"),
    )
    t = live.where(F.col("transfer_id").isNotNull()).join(mirrors, ["budget_id", "transfer_id"], "left")
    problem = (
        F.when(F.col("_m_exists").isNull(), F.lit("missing_mirror"))
        .when(~F.col("_m_transfer").eqNullSafe(F.col("id")), F.lit("not_mutual"))
        .when(F.col("_m_account") == F.col("account"), F.lit("same_account"))
        .when(F.col("amount") + F.col("_m_amount") != 0, F.lit("amount_mismatch"))
    )
    return t.select("budget_id", "id", "transfer_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def discover_tags(live: DataFrame) -> DataFrame:
    """Distinct note tags per budget with the number of rows carrying each."""
    tags = live.where(F.col("notes").contains("#")).select(
        "budget_id", F.explode(F.array_distinct(note_tags(F.col("notes")))).alias("tag")
    )
    return tags.groupBy("budget_id", "tag").agg(F.count(F.lit(1)).alias("n_rows"))


def rows_with_tags(live: DataFrame, tags: list[str]) -> DataFrame:
    """Rows whose notes carry every requested tag as a whole token."""
    found = F.array_sort(F.array_distinct(note_tags(F.col("notes"))))
    wanted = F.array(*[F.lit(t) for t in tags])
    t = live.where(F.col("notes").contains("#")).select("budget_id", "id", found.alias("tags"))
    return t.where(F.size(F.array_except(wanted, F.col("tags"))) == 0)


def ledger_bounds(live: DataFrame) -> DataFrame:
    """Earliest and latest top-level date and row count per budget."""
    return (
        live.where(~F.col("is_child"))
        .groupBy("budget_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def common_payees(
    resolved: DataFrame, payees: DataFrame, start: dt.date, end: dt.date, top_n: int = 10
) -> DataFrame:
    """Most used named payees per budget within a date window.

    Rows are counted per payee before ranking, so the window function runs
    over one row per payee, never over ledger rows.
    """
    named = payees.where(
        F.col("transfer_acct").isNull() & (F.length(trim_ws(F.col("name"))) > 0)
    ).select("budget_id", F.col("id").alias("payee"), "name")
    counts = (
        resolved.where(F.col("date").between(lit_date(start), lit_date(end)) & F.col("payee").isNotNull())
        .groupBy("budget_id", "payee")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("last_date"))
        .join(named, ["budget_id", "payee"])
    )
    w = Window.partitionBy("budget_id").orderBy(
        F.col("n_rows").desc(), F.lower(trim_ws(F.col("name"))), F.col("payee")
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(
        "budget_id", F.col("rank").cast("int"), F.col("payee").alias("payee_id"), "name", "n_rows", "last_date"
    )


# Ids inside a JSON value text: every double-quoted string.
QUOTED_STRING = r'"([^"\\]*)"'


def rule_payee_refs(rules: DataFrame, parts: tuple[str, ...] = ("conditions",)) -> DataFrame:
    """``(budget_id, rule_id, payee_id)`` for every quoted id in the value of
    a payee condition (or action) of a live rule."""
    live_rules = rules.where(not_true("tombstone"))
    frames = []
    for part in parts:
        frames.append(
            live_rules.select("budget_id", F.col("id").alias("rule_id"), F.explode(part).alias("c"))
            .where(F.col("c.field") == "payee")
            .select(
                "budget_id", "rule_id",
                F.explode(F.regexp_extract_all(F.col("c.value"), F.lit(QUOTED_STRING), 1)).alias("payee_id"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphaned_payees(payees: DataFrame, resolved: DataFrame, rules: DataFrame) -> DataFrame:
    """Live ordinary payees used by no live row and no live rule condition."""
    cands = payees.where(not_true("tombstone") & F.col("transfer_acct").isNull()).select(
        "budget_id", F.col("id").alias("payee_id"), "name"
    )
    used_tx = resolved.where(F.col("payee").isNotNull()).select(
        "budget_id", F.col("payee").alias("payee_id")
    )
    used_rules = rule_payee_refs(rules).select("budget_id", "payee_id")
    return cands.join(used_tx, ["budget_id", "payee_id"], "left_anti").join(
        used_rules, ["budget_id", "payee_id"], "left_anti"
    )


def payee_rule_counts(rules: DataFrame, payees: DataFrame) -> DataFrame:
    """Number of distinct live rules referring to each payee."""
    refs = rule_payee_refs(rules, ("conditions", "actions"))
    known = payees.select("budget_id", F.col("id").alias("payee_id")).distinct()
    return (
        refs.join(known, ["budget_id", "payee_id"], "left_semi")
        .groupBy("budget_id", "payee_id")
        .agg(F.count_distinct("rule_id").alias("n_rules"))
    )


def payee_directory(payees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payees for display; transfer payees take their account's name and are
    hidden when that account is gone."""
    accts = accounts.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("transfer_acct"), F.col("name").alias("_acct_name"), F.lit(True).alias("_open")
    )
    p = payees.where(not_true("tombstone")).join(accts, ["budget_id", "transfer_acct"], "left")
    is_transfer = F.col("transfer_acct").isNotNull()
    p = p.where(~is_transfer | F.col("_open"))
    return p.select(
        "budget_id", "id",
        F.when(is_transfer, F.col("_acct_name")).otherwise(F.col("name")).alias("name"),
        is_transfer.alias("is_transfer"),
        "transfer_acct",
    )


def search_transactions(
    resolved: DataFrame, payees: DataFrame, categories: DataFrame, accounts: DataFrame, text: str
) -> DataFrame:
    """Rows whose payee, transfer account, category or account name, or notes
    contain the folded search text.

    Names are matched on the dimension tables first; the ledger then only
    meets the (small) sets of matching ids.
    """
    needle = F.lit(text)
    folded_needle = fold_text(needle)

    def hits(col):
        return fold_text(col).contains(folded_needle)

    acct_names = accounts.select("budget_id", F.col("id").alias("_acct"), F.col("name").alias("_acct_name"))
    payee_hits = (
        payees.join(acct_names.withColumnRenamed("_acct", "transfer_acct"), ["budget_id", "transfer_acct"], "left")
        .where(hits(F.col("name")) | hits(F.col("_acct_name")))
        .select("budget_id", F.col("id").alias("payee"), F.lit(True).alias("_hp"))
    )
    cat_hits = categories.where(hits(F.col("name"))).select(
        "budget_id", F.col("id").alias("category"), F.lit(True).alias("_hc")
    )
    acct_hits = accounts.where(hits(F.col("name"))).select(
        "budget_id", F.col("id").alias("account"), F.lit(True).alias("_ha")
    )
    t = (
        resolved.join(payee_hits, ["budget_id", "payee"], "left")
        .join(cat_hits, ["budget_id", "category"], "left")
        .join(acct_hits, ["budget_id", "account"], "left")
    )
    return t.where(
        flag("_hp") | flag("_hc") | flag("_ha") | F.coalesce(hits(F.col("notes")), F.lit(False))
    ).select("budget_id", "id")


def uncategorized_rows(resolved: DataFrame, payees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows needing a category: on-budget, not a parent, no category and not
    a transfer to an on-budget account."""
    t = resolved.where(~F.col("is_parent") & F.col("category").isNull()).join(
        on_budget_accounts(accounts), ["budget_id", "account"], "left_semi"
    )
    t = with_transfer_flags(t, payees, accounts)
    return t.where(~F.col("on_budget_transfer")).select("budget_id", "id", "account", "date", "amount")


def scope_balances(balances: DataFrame, accounts: DataFrame, uncategorized: DataFrame) -> DataFrame:
    """Balances of open on-budget, open off-budget and closed accounts plus
    the uncategorized sum and count, per budget."""
    accts = accounts.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("account"),
        flag("closed").alias("_closed"), flag("offbudget").alias("_off"),
    )
    b = accts.join(balances, ["budget_id", "account"], "left").withColumn(
        "balance", F.coalesce("balance", F.lit(0))
    )
    per = b.groupBy("budget_id").agg(
        F.sum(F.when(~F.col("_closed") & ~F.col("_off"), F.col("balance")).otherwise(0)).alias("on_budget"),
        F.sum(F.when(~F.col("_closed") & F.col("_off"), F.col("balance")).otherwise(0)).alias("off_budget"),
        F.sum(F.when(F.col("_closed"), F.col("balance")).otherwise(0)).alias("closed"),
    )
    unc = uncategorized.groupBy("budget_id").agg(
        F.sum("amount").alias("uncategorized_sum"), F.count(F.lit(1)).alias("uncategorized_count")
    )
    return per.join(unc, "budget_id", "left").select(
        "budget_id",
        *[F.col(c).cast("bigint") for c in ("on_budget", "off_budget", "closed")],
        F.coalesce("uncategorized_sum", F.lit(0)).cast("bigint").alias("uncategorized_sum"),
        F.coalesce("uncategorized_count", F.lit(0)).cast("bigint").alias("uncategorized_count"),
    )


def filter_amount(live: DataFrame, op: str, value: int, flow: str | None = None) -> DataFrame:
    """Saved-filter amount test.

    ``isapprox`` is within ``round(0.075 * |value|)``; ``isbetween`` takes a
    ``(low, high)`` pair in either order.  ``outflow`` keeps negative rows
    and compares the negated amount, ``inflow`` keeps positive rows.
    """
    amt = F.col("amount")
    rows = live
    if flow == "outflow":
        rows = rows.where(amt < 0)
        amt = -amt
    elif flow == "inflow":
        rows = rows.where(amt > 0)
    if op == "isapprox":
        tol = int(abs(value) * 0.075 + 0.5)
        cond = amt.between(value - tol, value + tol)
    elif op == "isbetween":
        lo, hi = sorted(value)
        cond = amt.between(lo, hi)
    elif op == "is":
        cond = amt == value
    elif op in ("gt", "gte", "lt", "lte"):
        cond = {"gt": amt > value, "gte": amt >= value, "lt": amt < value, "lte": amt <= value}[op]
    else:
        raise ValueError(f"unknown amount op {op!r}")
    return rows.where(cond)


def flatten_redirects(dim: DataFrame, kind: str) -> DataFrame:
    """Follow merge redirects to their final target.

    Pointer chasing over the dimension table: each step is one join of the
    still-open chains with the table, so the work is proportional to the
    rows still moving.  A chain ends at a row that points at itself; it
    yields null at a null target, a missing row or a cycle (detected through
    the ids already visited).
    """
    m = dim.select("budget_id", "id", "target_id")
    state = m.select(
        "budget_id", "id",
        F.col("target_id").alias("_cur"),
        F.lit(0).alias("hops"),
        F.array("id").alias("_seen"),
        F.when(F.col("target_id").isNull(), F.lit("null"))
        .when(F.col("target_id") == F.col("id"), F.lit("done"))
        .otherwise(F.lit("open")).alias("_state"),
    ).withColumn("_final", F.when(F.col("_state") == "done", F.col("id")))
    nxt = m.select(
        "budget_id", F.col("id").alias("_cur"), F.col("target_id").alias("_next"),
        F.lit(True).alias("_exists"),
    )
    closed = state.where(F.col("_state") != "open")
    open_ = state.where(F.col("_state") == "open")
    while not open_.isEmpty():
        j = open_.join(nxt, ["budget_id", "_cur"], "left")
        seen = F.array_append("_seen", F.col("_cur"))
        new_state = (
            F.when(F.col("_exists").isNull() | F.col("_next").isNull(), F.lit("null"))
            .when(F.col("_next") == F.col("_cur"), F.lit("done"))
            .when(F.array_contains(seen, F.col("_next")), F.lit("null"))
            .otherwise(F.lit("open"))
        )
        j = j.select(
            "budget_id", "id",
            F.when(new_state == "open", F.col("_next")).otherwise(F.col("_cur")).alias("_cur"),
            (F.col("hops") + 1).alias("hops"),
            seen.alias("_seen"),
            new_state.alias("_state"),
            F.when(new_state == "done", F.col("_cur")).alias("_final"),
        )
        j = cut_lineage(j)
        closed = closed.unionByName(j.where(F.col("_state") != "open"))
        open_ = j.where(F.col("_state") == "open")
    return closed.select(
        F.lit(kind).alias("kind"), "budget_id", "id",
        F.col("_final").alias("final_target"),
        F.when(F.col("_final").isNotNull(), F.col("hops")).cast("int").alias("hops"),
    )


def pair_unlinked_transfers(live: DataFrame, payees: DataFrame) -> DataFrame:
    """Pair transfer rows that lost their mirror link with the opposite row
    of the other account, one to one, by id order within equal keys."""
    tp = payees.where(F.col("transfer_acct").isNotNull()).select(
        "budget_id", F.col("id").alias("payee"), F.col("transfer_acct").alias("_other")
    )
    c = live.where(F.col("transfer_id").isNull() & (F.col("amount") != 0)).join(tp, ["budget_id", "payee"])
    outs = c.where(F.col("amount") < 0).select(
        "budget_id", F.col("account").alias("_a"), F.col("_other").alias("_b"), "date",
        (-F.col("amount")).alias("_abs"), F.col("id").alias("out_id"),
    )
    ins = c.where(F.col("amount") > 0).select(
        "budget_id", F.col("_other").alias("_a"), F.col("account").alias("_b"), "date",
        F.col("amount").alias("_abs"), F.col("id").alias("in_id"),
    )
    keys = ["budget_id", "_a", "_b", "date", "_abs"]
    outs = outs.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("out_id")))
    ins = ins.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("in_id")))
    return outs.join(ins, [*keys, "_n"]).select("budget_id", "out_id", "in_id")


def learn_rename_rules(resolved: DataFrame) -> DataFrame:
    """Per payee, the sorted distinct raw bank names that were mapped to it."""
    names = (
        resolved.where(F.col("payee").isNotNull())
        .select("budget_id", "payee", trim_ws(F.col("imported_payee")).alias("_n"))
        .where(F.length("_n") > 0)
        .distinct()
    )
    return names.groupBy("budget_id", "payee").agg(
        F.array_sort(F.collect_list("_n")).alias("imported_names")
    )


def folded_names(payees: DataFrame, categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct names of payees, categories and accounts with their search key."""
    names = (
        payees.select("name")
        .unionByName(categories.select("name"))
        .unionByName(accounts.select("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.select("name", fold_text(F.col("name")).alias("folded"))


def export_rows(
    resolved: DataFrame, accounts: DataFrame, payees: DataFrame, categories: DataFrame
) -> DataFrame:
    """Ledger rows for export: names instead of ids, split markers, status.

    A parent shows amount 0 with its amount as ``split_amount`` and notes
    starting ``(SPLIT INTO n)``; its children are numbered ``(SPLIT i OF n)``
    in register order.  Amounts are dollars with two decimals.
    """
    acct_names = accounts.select("budget_id", F.col("id").alias("account"), F.col("name").alias("account_name"))
    payee_names = payees.join(
        accounts.select("budget_id", F.col("id").alias("transfer_acct"), F.col("name").alias("_acct")),
        ["budget_id", "transfer_acct"], "left",
    ).select(
        "budget_id", F.col("id").alias("payee"),
        F.when(F.col("transfer_acct").isNotNull(), F.col("_acct")).otherwise(F.col("name")).alias("payee_name"),
    )
    cat_names = categories.select(
        "budget_id", F.col("id").alias("category"),
        F.concat(F.col("group_name"), F.lit(": "), F.col("name")).alias("category_name"),
    )
    fam = Window.partitionBy("budget_id", "parent_id")
    kids = resolved.where(F.col("is_child")).select(
        "budget_id", "id",
        F.row_number().over(
            fam.orderBy(F.desc("date"), "starting_balance_flag", F.desc_nulls_last("sort_order"), "id")
        ).alias("_i"),
        F.count(F.lit(1)).over(fam).alias("_n"),
    )
    n_kids = resolved.where(F.col("is_child")).groupBy("budget_id", F.col("parent_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_kids")
    )
    t = (
        resolved.join(acct_names, ["budget_id", "account"], "left")
        .join(payee_names, ["budget_id", "payee"], "left")
        .join(cat_names, ["budget_id", "category"], "left")
        .join(kids, ["budget_id", "id"], "left")
        .join(n_kids, ["budget_id", "id"], "left")
    )
    own = F.coalesce("notes", F.lit(""))
    notes = (
        F.when(F.col("is_parent"), F.concat(F.lit("(SPLIT INTO "), F.coalesce("_kids", F.lit(0)), F.lit(") "), own))
        .when(F.col("is_child"), F.concat(F.lit("(SPLIT "), "_i", F.lit(" OF "), "_n", F.lit(") "), own))
        .otherwise(F.col("notes"))
    )
    dollars = (F.col("amount").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")
    status = (
        F.when(F.col("reconciled"), F.lit("Reconciled"))
        .when(F.col("cleared"), F.lit("Cleared"))
        .otherwise(F.lit("Not cleared"))
    )
    return t.select(
        "budget_id", "id", "account_name", "date", "payee_name", notes.alias("notes"), "category_name",
        F.when(F.col("is_parent"), F.lit(0).cast("decimal(20,2)")).otherwise(dollars).alias("amount"),
        F.when(F.col("is_parent"), dollars).otherwise(F.lit(0).cast("decimal(20,2)")).alias("split_amount"),
        status.alias("status"),
    )
