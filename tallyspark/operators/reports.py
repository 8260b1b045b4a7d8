"""Report operators: spending by category, net worth, cash flow, age of money.

Reports aggregate the ledger to ``(budget, account or category, month)``
first and only then meet a month spine, so the dense part of every plan is
as large as the number of accounts or categories times months, never the
number of ledger rows.  Running totals over a whole budget are computed in
two levels (per-month totals give each month's opening offset; a window
inside the month adds the rest), so no window partition ever holds more
than one month of one budget.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.amounts import round_half_up
from tallyspark.functions.dates import lit_date
from tallyspark.operators.ledger import flag, live_expense_categories, not_true, on_budget_accounts, transfer_payees


def month_spine(keys: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``keys`` crossed with the month starts from ``start`` to ``end``."""
    months = F.explode(F.sequence(lit_date(start), lit_date(end), F.expr("INTERVAL 1 MONTH")))
    return keys.select("*", months.alias("month"))


def cumulative_by_month(
    amounts: DataFrame, keys: list[str], start: dt.date, end: dt.date, value: str = "amount"
) -> DataFrame:
    """Per key and month in ``[start, end]``, the sum of ``value`` dated up to
    the month's last day (earlier rows included).

    Rows are summed per key and month first; the running sum then runs over
    the small per-month table.  Rows before ``start`` fold into an opening
    balance, rows after ``end`` are ignored.
    """
    month = F.trunc("date", "month")
    per_month = (
        amounts.where(F.col("date") <= F.last_day(lit_date(end)))
        .groupBy(*keys, F.greatest(month, F.add_months(lit_date(start), -1)).alias("month"))
        .agg(F.sum(value).alias("_m"))
    )
    grid = month_spine(amounts.select(*keys).distinct(), start, end)
    opening = per_month.where(F.col("month") < lit_date(start)).select(*keys, F.col("_m").alias("_open"))
    j = grid.join(per_month, [*keys, "month"], "left").join(opening, keys, "left")
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        *keys, "month",
        (F.coalesce("_open", F.lit(0)) + F.sum(F.coalesce("_m", F.lit(0))).over(w)).cast("bigint").alias("balance"),
    )


def bucketed_rows(
    resolved: DataFrame, payees: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Ledger rows of a time span with their ``month`` and ``bucket``.

    Buckets: off-budget accounts, transfers between on-budget accounts,
    uncategorized rows, and each category id.
    """
    offb = accounts.where(flag("offbudget")).select("budget_id", F.col("id").alias("account"), F.lit(True).alias("_off"))
    onb = on_budget_accounts(accounts).select("budget_id", F.col("account").alias("transfer_acct"), F.lit(True).alias("_to_on"))
    tp = transfer_payees(payees).join(onb, ["budget_id", "transfer_acct"], "left").select(
        "budget_id", "payee", flag("_to_on").alias("_to_on")
    )
    rows = (
        resolved.where(~F.col("is_parent") & F.col("date").between(lit_date(start), lit_date(end)))
        .join(offb, ["budget_id", "account"], "left")
        .join(tp, ["budget_id", "payee"], "left")
    )
    bucket = (
        F.when(flag("_off"), F.lit("off_budget"))
        .when(flag("_to_on"), F.lit("transfer"))
        .when(F.col("category").isNull(), F.lit("uncategorized"))
        .otherwise(F.col("category"))
    )
    return rows.withColumns({"bucket": bucket, "month": F.trunc("date", "month")})


def _flows() -> list[Column]:
    """Sums of money in, money out and both, and the number of rows."""
    amt = F.col("amount")
    return [
        F.sum(F.when(amt > 0, amt).otherwise(0)).cast("bigint").alias("deposits"),
        F.sum(F.when(amt < 0, amt).otherwise(0)).cast("bigint").alias("payments"),
        F.sum(amt).cast("bigint").alias("net"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def category_spending(
    resolved: DataFrame, payees: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Monthly deposits, payments and net per category bucket."""
    return bucketed_rows(resolved, payees, accounts, start, end).groupBy("budget_id", "bucket", "month").agg(*_flows())


def spending_breakdown(rows: DataFrame, budget_months: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly flows and budgets in total and by group, category, payee and account.

    ``rows`` come from ``bucketed_rows``.  They are summed once at the finest
    grain, and only those sums are dealt to the five dimensions, so subtotals
    agree.  ``budget_months`` holds the months to report.
    """
    groups = categories.select("budget_id", F.col("id").alias("category"), "group_id")
    fine = rows.where(~F.col("bucket").isin("off_budget", "transfer")).groupBy(
        "budget_id", "month", "category", "payee", "account"
    ).agg(*_flows()).withColumn("budgeted", F.lit(0))
    expense = live_expense_categories(categories).select("budget_id", F.col("id").alias("category"))
    planned = budget_months.join(expense, ["budget_id", "category"], "left_semi").groupBy(
        "budget_id", "month", "category"
    ).agg(F.sum("amount").alias("budgeted"))

    def dealt(t: DataFrame, dimensions: dict[str, str | None]) -> DataFrame:
        items = [
            F.struct(F.lit(d).alias("dimension"), (F.col(c) if c else F.lit(None).cast("string")).alias("item"))
            for d, c in dimensions.items()
        ]
        return t.join(groups, ["budget_id", "category"], "left").withColumn("_at", F.explode(F.array(*items)))

    by_plan = {"total": None, "group": "group_id", "category": "category"}
    both = dealt(fine, by_plan | {"payee": "payee", "account": "account"}).unionByName(
        dealt(planned, by_plan), allowMissingColumns=True
    )
    sums = both.groupBy("budget_id", "month", "_at.dimension", "_at.item").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("deposits", "payments", "net", "n_rows", "budgeted")]
    ).where((F.col("n_rows") > 0) | (F.col("budgeted") != 0))
    return sums.withColumn("budgeted", F.when(~F.col("dimension").isin("payee", "account"), F.col("budgeted")))


def net_worth(live: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Month-end assets, debt, total and change per budget."""
    rows = live.where(~F.col("is_parent")).select("budget_id", "account", "date", "amount")
    bal = cumulative_by_month(rows, ["budget_id", "account"], start, end)
    per = bal.groupBy("budget_id", "month").agg(
        F.sum(F.when(F.col("balance") > 0, F.col("balance")).otherwise(0)).cast("bigint").alias("assets"),
        F.sum(F.when(F.col("balance") < 0, F.col("balance")).otherwise(0)).cast("bigint").alias("debt"),
    )
    opening = rows.where(F.col("date") < lit_date(start)).groupBy("budget_id").agg(F.sum("amount").alias("_open"))
    per = per.join(opening, "budget_id", "left").withColumn("total", F.col("assets") + F.col("debt"))
    w = Window.partitionBy("budget_id").orderBy("month")
    prev = F.coalesce(F.lag("total").over(w), F.coalesce("_open", F.lit(0)))
    return per.select(
        "budget_id", "month", "assets", "debt", F.col("total").cast("bigint").alias("total"),
        (F.col("total") - prev).cast("bigint").alias("change"),
    )


def balance_history(live: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Month-end balance of every live account and its percent change from
    the first to the last month."""
    accts = accounts.where(not_true("tombstone")).select("budget_id", F.col("id").alias("account")).distinct()
    rows = live.where(~F.col("is_parent")).select("budget_id", "account", "date", "amount")
    bal = cumulative_by_month(rows, ["budget_id", "account"], start, end)
    grid = month_spine(accts, start, end).join(bal, ["budget_id", "account", "month"], "left").withColumn(
        "balance", F.coalesce("balance", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("budget_id", "account")
    first = F.first(F.when(F.col("month") == lit_date(start), F.col("balance")), ignorenulls=True).over(w)
    last = F.first(F.when(F.col("month") == lit_date(end), F.col("balance")), ignorenulls=True).over(w)
    pct = F.when(first == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (last - first) / F.abs(first))
    return grid.select("budget_id", "account", "month", "balance", pct.cast("double").alias("pct_change"))


def cash_flow_rows(live: DataFrame, payees: DataFrame, accounts: DataFrame) -> DataFrame:
    """On-budget, non-parent rows with an ``is_transfer`` flag."""
    tp = transfer_payees(payees).select("budget_id", "payee", F.lit(True).alias("is_transfer"))
    return (
        live.where(~F.col("is_parent"))
        .join(on_budget_accounts(accounts), ["budget_id", "account"], "left_semi")
        .join(tp, ["budget_id", "payee"], "left")
        .select("budget_id", "id", "date", "amount", flag("is_transfer").alias("is_transfer"))
    )


def cash_flow(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly income, expense and transfers with the running balance."""
    amt, tr = F.col("amount"), F.col("is_transfer")
    flows = (
        rows.where(F.col("date").between(lit_date(start), F.last_day(lit_date(end))))
        .groupBy("budget_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum(F.when(~tr & (amt > 0), amt).otherwise(0)).alias("income"),
            F.sum(F.when(~tr & (amt < 0), amt).otherwise(0)).alias("expense"),
            F.sum(F.when(tr, amt).otherwise(0)).alias("transfers"),
        )
    )
    bal = cumulative_by_month(rows.select("budget_id", "date", "amount"), ["budget_id"], start, end)
    budgets = rows.select("budget_id").distinct()
    return (
        month_spine(budgets, start, end)
        .join(flows, ["budget_id", "month"], "left")
        .join(bal, ["budget_id", "month"], "left")
        .select(
            "budget_id", "month",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("income", "expense", "transfers", "balance")],
        )
    )


def calendar_activity(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily income and expense with each day's share of its month."""
    amt = F.col("amount")
    daily = (
        rows.where(~F.col("is_transfer") & F.col("date").between(lit_date(start), lit_date(end)))
        .groupBy("budget_id", "date")
        .agg(
            F.sum(F.when(amt > 0, amt).otherwise(0)).cast("bigint").alias("income"),
            F.sum(F.when(amt < 0, amt).otherwise(0)).cast("bigint").alias("expense"),
        )
    )
    w = Window.partitionBy("budget_id", F.trunc("date", "month"))

    def pct(c: str) -> Column:
        tot = F.sum(c).over(w)
        return F.when(tot == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col(c) / tot).alias(f"{c}_pct")

    return daily.select("budget_id", "date", "income", "expense", pct("income"), pct("expense"))


def spending_pace(spend: DataFrame, month: dt.date, compare_to: dt.date, n_avg: int = 3) -> DataFrame:
    """Cumulative spend by day bucket (days 28 to 31 share bucket 28) for a
    month, a comparison month and the mean of the ``n_avg`` months before
    ``month``."""
    first = min(compare_to, _add_months(month, -n_avg))
    daily = (
        spend.where(F.col("date").between(lit_date(first), F.last_day(lit_date(month))))
        .groupBy("budget_id", F.trunc("date", "month").alias("month"), F.least(F.dayofmonth("date"), F.lit(28)).alias("day"))
        .agg(F.sum("spend").alias("_s"))
    )
    budgets = spend.select("budget_id").distinct()
    months = [month, compare_to] + [_add_months(month, -k) for k in range(1, n_avg + 1)]
    grid = budgets.select(
        "budget_id",
        F.explode(F.array(*[lit_date(m) for m in sorted(set(months))])).alias("month"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(28))).alias("day"))
    w = Window.partitionBy("budget_id", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(daily, ["budget_id", "month", "day"], "left").withColumn(
        "_cum", F.sum(F.coalesce("_s", F.lit(0))).over(w)
    )
    avg_months = [lit_date(_add_months(month, -k)) for k in range(1, n_avg + 1)]
    return cum.groupBy("budget_id", "day").agg(
        F.sum(F.when(F.col("month") == lit_date(month), F.col("_cum")).otherwise(0)).cast("bigint").alias("this_month"),
        F.sum(F.when(F.col("month") == lit_date(compare_to), F.col("_cum")).otherwise(0)).cast("bigint").alias("last_month"),
        (F.sum(F.when(F.col("month").isin(*avg_months), F.col("_cum")).otherwise(0)) / F.lit(float(n_avg))).alias("avg_3"),
    ).select("budget_id", F.col("day").cast("int"), "this_month", "last_month", "avg_3")


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def summary_metric(spend_rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Total spending and its rate per transaction, month and year."""
    days = (end - start).days + 1
    rows = spend_rows.where(F.col("date").between(lit_date(start), lit_date(end)))
    agg = rows.groupBy("budget_id").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("_n"))
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    return agg.select(
        "budget_id", F.col("total").cast("bigint"),
        (F.col("total") / F.col("_n")).alias("per_transaction"),
        (F.col("total") / F.lit(float(months))).alias("per_month"),
        (F.col("total") / F.lit(days / 365.25)).alias("per_year"),
    )


def _running_in_order(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` per budget in (date, id) order, in two levels."""
    m = F.trunc("date", "month")
    rows = rows.withColumn("_month", m)
    totals = rows.groupBy("budget_id", "_month").agg(F.sum(value).alias("_mt"))
    wm = Window.partitionBy("budget_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("budget_id", "_month", F.coalesce(F.sum("_mt").over(wm), F.lit(0)).alias("_off"))
    wi = Window.partitionBy("budget_id", "_month").orderBy("date", "id").rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("_in", F.sum(value).over(wi))
    return inner.join(offsets, ["budget_id", "_month"]).withColumn(out, F.col("_off") + F.col("_in")).drop(
        "_month", "_in", "_off"
    )


def age_of_money(rows: DataFrame) -> DataFrame:
    """First-in first-out age of the money each outflow spends.

    Income and outflows each get a running total in date order.  Outflow j
    spends the positions ``(E[j-1], E[j]]`` of the income queue; its age
    comes from the income bucket holding position ``min(E[j], T)``, T being
    all income.  Finding that bucket is an as-of lookup; it runs as an
    equi-join on ``(budget, block)``, where the amount axis is cut into
    blocks of about one average income, each income row is repeated for the
    blocks it overlaps and each outflow probes only its own block.  Hot
    budgets are thereby spread over many join keys.
    """
    inc = _running_in_order(rows.where(F.col("amount") > 0), "amount", "_hi")
    exp = _running_in_order(
        rows.where(F.col("amount") < 0).withColumn("_abs", -F.col("amount")), "_abs", "_e"
    )
    per_budget = inc.groupBy("budget_id").agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_block", F.greatest(F.lit(1), F.ceil(F.col("_total") / F.col("_n"))).cast("bigint"))
    inc = inc.join(per_budget.select("budget_id", "_block"), "budget_id").withColumn(
        "_lo", F.col("_hi") - F.col("amount")
    )
    inc_blocks = inc.select(
        "budget_id", F.col("date").alias("_inc_date"), "_lo", "_hi",
        F.explode(
            F.sequence(F.floor((F.col("_lo") + 1) / F.col("_block")), F.floor(F.col("_hi") / F.col("_block")))
        ).alias("_b"),
    )
    probes = exp.join(per_budget, "budget_id").where(F.col("_e") - F.col("_abs") < F.col("_total"))
    probes = probes.withColumn("_t", F.least(F.col("_e"), F.col("_total"))).withColumn(
        "_b", F.floor(F.col("_t") / F.col("_block"))
    )
    hit = probes.join(inc_blocks, ["budget_id", "_b"]).where(
        (F.col("_lo") < F.col("_t")) & (F.col("_t") <= F.col("_hi"))
    )
    return hit.select(
        "budget_id", "id", "date",
        F.greatest(F.lit(0), F.datediff("date", "_inc_date")).cast("int").alias("age_days"),
    )


def age_of_money_trend(ages: DataFrame, end: dt.date, window: int = 10, threshold: int = 2) -> DataFrame:
    """Month-end mean of the last ``window`` ages, carried through months
    without spending, with an up, down or flat trend.

    The last ``window`` ages of each month are collected inside the month;
    a month's figure then needs only the tails of the ``window`` months
    before it that had ages, so the window over months stays small.
    """
    by_month = Window.partitionBy("budget_id", "_month").orderBy(F.col("date").desc(), F.col("id").desc())
    tails = (
        ages.where(F.col("date") <= lit_date(end))
        .withColumn("_month", F.trunc("date", "month"))
        .withColumn("_r", F.row_number().over(by_month))
        .where(F.col("_r") <= window)
        .groupBy("budget_id", "_month")
        .agg(F.array_sort(F.collect_list(F.struct("date", "id", "age_days"))).alias("_tail"))
    )
    wm = Window.partitionBy("budget_id").orderBy("_month").rowsBetween(-(window - 1), 0)
    recent = tails.select(
        "budget_id", F.col("_month").alias("month"), F.flatten(F.collect_list("_tail").over(wm)).alias("_all")
    ).select(
        "budget_id", "month",
        F.slice("_all", F.greatest(F.lit(1), F.size("_all") - window + 1), F.lit(window)).alias("_last"),
    )
    # collect_list over a frame keeps frame order, so the flattened array is
    # in (date, id) order and its last elements are the latest ages.
    mean = F.aggregate("_last", F.lit(0.0), lambda acc, x: acc + x["age_days"]) / F.size("_last")
    recent = recent.select("budget_id", "month", round_half_up(mean).cast("int").alias("_age"))
    first = recent.groupBy("budget_id").agg(F.min("month").alias("_first"))
    grid = first.select(
        "budget_id", F.explode(F.sequence("_first", lit_date(end), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    wf = Window.partitionBy("budget_id").orderBy("month")
    t = grid.join(recent, ["budget_id", "month"], "left").withColumn(
        "age", F.last("_age", ignorenulls=True).over(wf.rowsBetween(Window.unboundedPreceding, 0))
    )
    prev = F.lag("age").over(wf)
    trend = (
        F.when(prev.isNull(), F.lit("flat"))
        .when(F.col("age") - prev > threshold, F.lit("up"))
        .when(prev - F.col("age") > threshold, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return t.select("budget_id", "month", "age", trend.alias("trend"))


def crossover(
    balances: DataFrame, flows: DataFrame, annual_growth: float = 0.05, withdrawal: float = 0.04, horizon: int = 600
) -> DataFrame:
    """Months until savings growing monthly cover expenses at the withdrawal rate.

    ``balances`` has ``(budget_id, balance0)`` and ``flows`` has
    ``(budget_id, contribution, expenses)``.  The balance after k months is
    the closed form of ``b[k] = (b[k-1] + c) * (1 + r)``, evaluated for
    every k up to the horizon and reduced with ``min``.
    """
    r = (1 + annual_growth) ** (1 / 12) - 1
    g = 1 + r
    t = balances.join(flows, "budget_id", "left").select(
        "budget_id", "balance0",
        F.coalesce("contribution", F.lit(0.0)).alias("c"),
        F.coalesce("expenses", F.lit(0.0)).alias("e"),
    )
    k = F.col("k")
    gk = F.pow(F.lit(g), k)
    bal = gk * F.col("balance0") + F.col("c") * F.lit(g) * (gk - 1) / F.lit(r)
    steps = t.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k")).withColumn(
        "_ok", F.when(k == 0, F.col("balance0") * withdrawal / 12 >= F.col("e")).otherwise(bal * withdrawal / 12 >= F.col("e"))
    )
    return steps.groupBy("budget_id").agg(
        F.min(F.when(F.col("_ok"), k)).cast("int").alias("months"),
        (F.first("e") * 12 / withdrawal).alias("target_balance"),
    )
