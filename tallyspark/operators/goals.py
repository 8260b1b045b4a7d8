"""Budget goal directives written in category notes.

A note line such as ``#template 50``, ``#template-2 up to 300``, ``#goal
900`` or ``#cleanup source`` is a directive for the monthly budgeting
jobs.  ``extract_goals`` turns every note into typed directive rows in one
pass over the categories table, with malformed lines kept as error rows so
they can be reported instead of silently ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_ws
from tallyspark.operators.ledger import not_true

# A directive line's first token starts with one of these prefixes; the
# prefix names the directive kind.
DIRECTIVE_PREFIXES = {"#templ": "template", "#goa": "goal", "#clean": "cleanup"}
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def extract_goals(categories: DataFrame) -> DataFrame:
    """Directive rows ``(budget_id, category, line_no, directive, priority, body, is_error)``."""
    lines = categories.where(not_true("tombstone") & F.col("note").isNotNull()).select(
        "budget_id", F.col("id").alias("category"),
        F.posexplode(F.split(F.col("note"), "\n")).alias("_pos", "_raw"),
    )
    line = trim_ws(F.col("_raw"))
    t = lines.select(
        "budget_id", "category", (F.col("_pos") + 1).cast("int").alias("line_no"), line.alias("_line")
    ).withColumns(
        {
            "_tok": F.regexp_extract("_line", r"^(\S+)", 1),
            "body": trim_ws(F.regexp_replace("_line", r"^\S+", "")),
        }
    )
    directive = None
    for prefix, kind in DIRECTIVE_PREFIXES.items():
        test = F.col("_tok").startswith(prefix)
        directive = F.when(test, F.lit(kind)) if directive is None else directive.when(test, F.lit(kind))
    t = t.withColumn("directive", directive).where(F.col("directive").isNotNull())
    numbered = F.col("_tok").rlike("^#template-[0-9]+$")
    exact = F.col("_tok").isin("#template", "#goal", "#cleanup") | numbered
    bad_goal = (F.col("_tok") == "#goal") & ~F.col("body").rlike(NUMBER)
    return t.select(
        "budget_id", "category", "line_no", "directive",
        F.when(numbered, F.substring("_tok", 11, 100).try_cast("int")).alias("priority"),
        "body",
        (~exact | bad_goal).alias("is_error"),
    )


NUM = r"(-?[0-9]+(?:\.[0-9]+)?)"
# Template forms, as patterns over the directive body.
TEMPLATE_FORMS = {
    "fixed": rf"^{NUM}$",
    "up_to": rf"^up to {NUM}$",
    "fixed_up_to": rf"^{NUM} up to {NUM}( hold)?$",
    "repeat": rf"^{NUM} repeat every ([0-9]+) months? starting ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$",
    "by_date": rf"^{NUM} by ([0-9]{{4}}-[0-9]{{2}})$",
    "average": r"^average ([0-9]+) months?$",
    "percent": rf"^{NUM}% of all income$",
    "schedule": r"^schedule (.+)$",
}


def template_requests(goals, carried, activity, income, schedule_amounts, month) -> DataFrame:
    """What each template line asks for in ``month``, in cents.

    ``goals`` are valid ``template`` rows of ``extract_goals``; ``carried``
    has each category's positive leftover from the month before;
    ``activity`` the zero-filled category-month activity; ``income`` each
    budget's income of that month; ``schedule_amounts`` the amount
    due per (budget, schedule name) in the month.
    """
    body = F.lower(F.col("body"))
    t = goals.where((F.col("directive") == "template") & ~F.col("is_error"))
    form = None
    for name, pattern in TEMPLATE_FORMS.items():
        test = body.rlike(pattern)
        form = F.when(test, F.lit(name)) if form is None else form.when(test, F.lit(name))
    t = t.withColumn("form", form).where(F.col("form").isNotNull())

    def dollars(pattern: str, i: int):
        return F.regexp_extract(body, pattern, i).try_cast("double") * 100

    t = t.join(carried, ["budget_id", "category"], "left").withColumn("_carried", F.coalesce("carried", F.lit(0)))
    m = F.lit(month)

    def months_since(d):
        return F.floor(F.months_between(m, d)).cast("int")

    fixed = dollars(TEMPLATE_FORMS["fixed"], 1)
    up_to = F.greatest(F.lit(0.0), dollars(TEMPLATE_FORMS["up_to"], 1) - F.col("_carried"))
    fixed_up_to = F.least(
        dollars(TEMPLATE_FORMS["fixed_up_to"], 1),
        F.greatest(F.lit(0.0), dollars(TEMPLATE_FORMS["fixed_up_to"], 2) - F.col("_carried")),
    )
    start = F.to_date(F.regexp_extract(body, TEMPLATE_FORMS["repeat"], 3))
    every = F.regexp_extract(body, TEMPLATE_FORMS["repeat"], 2).try_cast("int")
    repeat = F.when(
        (m >= start) & (F.pmod(months_since(start), F.greatest(every, F.lit(1))) == 0),
        dollars(TEMPLATE_FORMS["repeat"], 1),
    ).otherwise(F.lit(0.0))
    target = F.to_date(F.concat(F.regexp_extract(body, TEMPLATE_FORMS["by_date"], 2), F.lit("-01")))
    left = F.greatest(F.lit(0), F.floor(F.months_between(target, m)).cast("int"))
    by_date = F.greatest(F.lit(0.0), F.floor((dollars(TEMPLATE_FORMS["by_date"], 1) - F.col("_carried")) / (left + 1) + 0.5))
    t = t.withColumn("_n_avg", F.regexp_extract(body, TEMPLATE_FORMS["average"], 1).try_cast("int"))
    past = activity.where(F.col("month") < m).join(
        t.where(F.col("form") == "average").select("budget_id", "category", "_n_avg").distinct(), ["budget_id", "category"]
    ).where(F.col("month") >= F.add_months(m, -F.col("_n_avg")))
    avg = past.groupBy("budget_id", "category", "_n_avg").agg((-F.sum("activity") / F.first("_n_avg")).alias("_avg"))
    t = t.join(avg, ["budget_id", "category", "_n_avg"], "left").join(income, "budget_id", "left")
    percent = F.greatest(F.lit(0.0), F.regexp_extract(body, TEMPLATE_FORMS["percent"], 1).try_cast("double") / 100 * F.coalesce("income", F.lit(0)))
    t = t.withColumn("_schedule_name", F.regexp_extract(F.col("body"), r"(?i)^schedule (.+)$", 1)).join(
        schedule_amounts, ["budget_id", "_schedule_name"], "left"
    )
    request = (
        F.when(F.col("form") == "fixed", fixed)
        .when(F.col("form") == "up_to", up_to)
        .when(F.col("form") == "fixed_up_to", fixed_up_to)
        .when(F.col("form") == "repeat", repeat)
        .when(F.col("form") == "by_date", by_date)
        .when(F.col("form") == "average", F.greatest(F.lit(0.0), F.coalesce("_avg", F.lit(0.0))))
        .when(F.col("form") == "percent", percent)
        .when(F.col("form") == "schedule", F.coalesce("_due", F.lit(0)))
    )
    return t.select(
        "budget_id", "category", "line_no", F.coalesce("priority", F.lit(0)).alias("priority"), "form",
        F.floor(request + 0.5).cast("bigint").alias("requested"),
    )


def allocate_by_priority(requests, available, order) -> DataFrame:
    """Fund requests in ascending priority, then category order.

    Priority 0 is always funded (it may overdraw); other requests get at
    most what is left of the budget's available funds.  ``available`` has
    ``(budget_id, available)``; ``order`` has ``(budget_id, category,
    sort_order)``.
    """
    per_cat = requests.groupBy("budget_id", "category", "priority").agg(F.sum("requested").alias("requested"))
    t = per_cat.join(order, ["budget_id", "category"], "left").join(available, "budget_id", "left")
    w = Window.partitionBy("budget_id").orderBy("priority", F.col("sort_order").asc_nulls_last(), "category")
    before = F.coalesce(F.sum("requested").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    t = t.withColumn("_before", before)
    room = F.greatest(F.lit(0), F.coalesce("available", F.lit(0)) - F.col("_before"))
    funded = F.when(F.col("priority") == 0, F.col("requested")).otherwise(F.least(F.col("requested"), room))
    return t.select("budget_id", "category", "priority", "requested", funded.cast("bigint").alias("budgeted"))


# "source", "sink 3", "Holidays source" or "Holidays sink 2"; any other text names the group a category belongs to.
CLEANUP_LINE = r"^(?:(.*\S)\s+)?((?i:source|sink))(?:\s+([0-9]+))?$"


def cleanup_roles(goals: DataFrame) -> DataFrame:
    """What each category does at month end: ``(budget_id, pool, category, kind, weight)``.

    ``kind`` is ``source``, ``sink`` or ``member``; ``pool`` names the group and is
    empty for the whole budget.  Of several lines of one kind the first counts,
    apart for groups and the whole budget.
    """
    part = [F.regexp_extract("body", CLEANUP_LINE, i) for i in range(4)]
    kind = F.when(part[2] == "", F.lit("member")).otherwise(F.lower(part[2]))
    pool = F.when(part[2] == "", F.col("body")).otherwise(part[1])
    weight = F.greatest(F.coalesce(part[3].try_cast("bigint"), F.lit(1)), F.lit(1))
    lines = goals.where((F.col("directive") == "cleanup") & ~F.col("is_error") & (F.col("body") != ""))
    return lines.groupBy("budget_id", "category", kind.alias("kind"), (pool == "").alias("_whole")).agg(
        F.min_by(F.struct(pool.alias("pool"), weight.alias("weight")), "line_no").alias("_first")
    ).select("budget_id", "_first.pool", "category", "kind", "_first.weight")


def _settle_pools(roles: DataFrame, balances: DataFrame, cash: DataFrame) -> DataFrame:
    """``(budget_id, category, change)`` after every pool took what its sources hold,
    covered its overspent members in order and shared the rest among its sinks."""
    pool = Window.partitionBy("budget_id", "pool")
    in_order = pool.orderBy(F.col("sort_order").asc_nulls_last(), "category", "kind").rowsBetween(Window.unboundedPreceding, 0)
    kind, left = F.col("kind"), F.col("leftover")
    overspent = (kind == "member") & (left < 0) & ~F.coalesce("carryover", F.lit(False))
    t = roles.join(balances, ["budget_id", "category"]).join(cash, "budget_id", "left").withColumns({
        "_given": F.when((kind == "source") & (left > 0), left).otherwise(0),
        "_need": F.when(overspent, -left).otherwise(0),
        "_weight": F.when(kind == "sink", F.col("weight")).otherwise(0),
    }).withColumns({
        "_cash": F.greatest(F.sum("_given").over(pool) + F.coalesce("cash", F.lit(0)), F.lit(0)),
        "_needs": F.sum("_need").over(in_order), "_weights": F.sum("_weight").over(in_order),
        "_all_needs": F.sum("_need").over(pool), "_all_weights": F.sum("_weight").over(pool),
    })
    covered = F.least("_needs", "_cash") - F.least(F.col("_needs") - F.col("_need"), F.col("_cash"))
    rest = F.col("_cash") - F.least("_all_needs", "_cash")
    # Differences of rounded running shares add up to the whole rest.
    share = F.floor(rest * F.col("_weights") / F.col("_all_weights")) - F.floor(
        rest * (F.col("_weights") - F.col("_weight")) / F.col("_all_weights"))
    change = covered - F.col("_given") + F.when(F.col("_weight") > 0, share).otherwise(0)
    return t.groupBy("budget_id", "category").agg(F.sum(change).cast("bigint").alias("change"))


def month_end_cleanup(balances: DataFrame, roles: DataFrame, order: DataFrame, available: DataFrame | None = None) -> DataFrame:
    """Budget changes that tidy up a month: ``(budget_id, category, change)``.

    First each group moves money among its own categories; a group of sources
    alone is left as it is.  Then the whole budget's sources give what they hold
    to the money left to budget (``available``: ``budget_id, available``; none
    if not given).  That money covers overspent categories without carryover in
    category order, and sinks share the rest by weight.
    """
    b = balances.select("budget_id", "category", "leftover", "carryover").join(order, ["budget_id", "category"], "left")
    grouped = roles.where(F.col("pool") != "")
    served = grouped.where(F.col("kind") != "source").select("budget_id", "pool").distinct()
    no_cash = b.select("budget_id", F.lit(0).cast("bigint").alias("cash")).limit(0)
    within = _settle_pools(grouped.join(served, ["budget_id", "pool"], "left_semi"), b, no_cash)

    b = b.join(within, ["budget_id", "category"], "left").withColumn("leftover", F.col("leftover") + F.coalesce("change", F.lit(0)))
    cash = b.groupBy("budget_id").agg((-F.sum(F.coalesce("change", F.lit(0)))).alias("_returned"))
    if available is None:
        cash = cash.withColumn("available", F.lit(0))
    else:
        cash = cash.join(available, "budget_id", "left")
    cash = cash.select("budget_id", (F.col("_returned") + F.coalesce("available", F.lit(0))).alias("cash"))
    everyone = b.select("budget_id", F.lit("").alias("pool"), "category", F.lit("member").alias("kind"), F.lit(1).cast("bigint").alias("weight"))
    whole = roles.where((F.col("pool") == "") & (F.col("kind") != "member")).unionByName(everyone)
    moves = within.unionByName(_settle_pools(whole, b.drop("change"), cash))
    return moves.groupBy("budget_id", "category").agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def allocate_remainder(goals: DataFrame, available: DataFrame) -> DataFrame:
    """Share each budget's remaining funds among goals by weight, capping
    each at its limit and passing what capped goals leave to the others.

    ``goals`` has ``(budget_id, category, weight, limit)`` (null limit: no
    cap); ``available`` has ``(budget_id, available)`` in cents.  Repeating
    the share as goals hit their limits ends at one fill level: every goal
    gets ``min(weight * level, limit)``.  Sorting goals by ``limit / weight``
    and taking prefix sums finds that level exactly, without iterating.
    Amounts are whole cents; the last uncapped goal takes the leftover cents.
    """
    g = goals.where(F.col("weight") > 0).join(available, "budget_id")
    ratio = F.when(F.col("limit").isNull(), F.lit(float("inf"))).otherwise(F.col("limit") / F.col("weight"))
    g = g.withColumn("_ratio", ratio)
    w = Window.partitionBy("budget_id").orderBy("_ratio", "category")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    g = g.withColumns({
        "_capped_sum": F.coalesce(F.sum(F.coalesce("limit", F.lit(0))).over(before), F.lit(0)),
        "_rest_weight": F.sum("weight").over(after),
    })
    g = g.withColumn("_level", (F.col("available") - F.col("_capped_sum")) / F.col("_rest_weight"))
    # The fill level is the candidate at the first goal its own level does not cap.
    level = g.where(F.col("_level") <= F.col("_ratio")).groupBy("budget_id").agg(
        F.min_by("_level", F.struct("_ratio", "category")).alias("level")
    )
    g = g.join(level, "budget_id", "left").withColumn(
        "_raw", F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least(F.col("weight") * F.col("level"), F.coalesce("limit", F.lit(float("inf")))))
    )
    g = g.withColumn("_cents", F.greatest(F.floor("_raw"), F.lit(0)).cast("bigint"))
    last_open = Window.partitionBy("budget_id").orderBy(F.col("_ratio").desc(), F.col("category").desc())
    spread = F.sum("_cents").over(Window.partitionBy("budget_id"))
    g = g.withColumn("_is_last", (F.row_number().over(last_open) == 1) & F.col("level").isNotNull())
    amount = F.when(F.col("_is_last"), F.col("_cents") + F.greatest(F.col("available") - spread, F.lit(0))).otherwise(F.col("_cents"))
    return g.select("budget_id", "category", "weight", "limit", amount.cast("bigint").alias("allocated"))


def move_funds(moves: DataFrame, balances: DataFrame, to_budget: DataFrame) -> DataFrame:
    """Apply fund moves in order.

    ``moves`` has ``(budget_id, seq, kind, from_category, to_category,
    amount)`` with kind ``cover`` (up to the target's overspending, capped by
    what the source holds), ``assign`` (from the money left to budget,
    never below zero) or ``transfer`` (uncapped).  ``balances`` has each
    category's ``leftover``; ``to_budget`` each budget's ``available``.
    Caps shared by several moves are applied in ``seq`` order with running
    sums: a move gets ``min(cumulative request, cap)`` minus what earlier
    moves already took.  Output: the applied amount of every move.
    """
    bal = balances.select("budget_id", "category", "leftover")
    m = moves.join(
        bal.select("budget_id", F.col("category").alias("to_category"), F.col("leftover").alias("_to_left")),
        ["budget_id", "to_category"], "left",
    ).join(
        bal.select("budget_id", F.col("category").alias("from_category"), F.col("leftover").alias("_from_left")),
        ["budget_id", "from_category"], "left",
    ).join(to_budget, "budget_id", "left")
    need = F.when(F.col("kind") == "cover", F.least(F.col("amount"), F.greatest(-F.col("_to_left"), F.lit(0)))).otherwise(F.col("amount"))
    m = m.withColumn("_need", F.greatest(F.coalesce(need, F.lit(0)), F.lit(0)))
    pool = F.when(F.col("kind") == "cover", F.col("from_category")).when(F.col("kind") == "assign", F.lit("<to budget>"))
    cap = F.when(F.col("kind") == "cover", F.greatest(F.coalesce("_from_left", F.lit(0)), F.lit(0))).when(
        F.col("kind") == "assign", F.greatest(F.coalesce("available", F.lit(0)), F.lit(0))
    )
    m = m.withColumns({"_pool": pool, "_cap": cap})
    w = Window.partitionBy("budget_id", "_pool").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("_need").over(w)
    applied = F.when(
        F.col("_pool").isNull(), F.col("_need")
    ).otherwise(F.least(cum, F.col("_cap")) - F.least(cum - F.col("_need"), F.col("_cap")))
    return m.select(
        "budget_id", "seq", "kind", "from_category", "to_category", "amount", applied.cast("bigint").alias("applied")
    )
