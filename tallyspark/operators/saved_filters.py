"""Searches that users saved, run over their ledgers all at once.

Each stored condition is translated once into one of four tests: an id or text
out of a list, a whole number in a range, a text inside the notes, or tags.
Names are looked up in the payee, category and account tables at that point,
so the ledger meets ids only.

Every filter is then filed under keys that a matching row must carry, such as
``payee=<id>`` or ``month=2024-03``.  A row looks up its own few keys and is
tested against the filters found there.  Filters that no key can narrow down
(open ranges, exclusions) are filed under ``*`` and meet every row of their budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import fold_text, note_tags
from tallyspark.operators.ledger import flag, not_true

_FAR = 2**62
_ID_FIELDS = ["payee", "category", "account"]
_FILTER = ["budget_id", "filter_id"]
# A date range up to this many days is filed under its months.
_INDEXED_DAYS = 366


def _named_things(payees: DataFrame, categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(budget_id, field, thing, name, off)`` of all that conditions can refer to by name."""
    names = accounts.select("budget_id", F.col("id").alias("transfer_acct"), F.col("name").alias("_account_name"))
    p = payees.join(names, ["budget_id", "transfer_acct"], "left").select(
        "budget_id", F.lit("payee").alias("field"), F.col("id").alias("thing"),
        F.when(F.col("transfer_acct").isNull(), F.col("name")).otherwise(F.col("_account_name")).alias("name"),
        F.lit(None).cast("boolean").alias("off"),
    )
    c = categories.select("budget_id", F.lit("category"), "id", "name", F.lit(None).cast("boolean"))
    a = accounts.select("budget_id", F.lit("account"), "id", "name", flag("offbudget"))
    things = p.union(c).union(a)
    return things.withColumn("name", fold_text(F.col("name")))


def date_range(op: Column, text: Column) -> tuple[Column, Column]:
    """First and last day (days since 1970) that a date condition allows; null when impossible."""
    length = F.length(text)
    whole = F.when(length == 10, text).when(length == 7, F.concat(text, F.lit("-01"))).when(
        length == 4, F.concat(text, F.lit("-01-01"))
    )
    first = F.when(whole.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(whole, "yyyy-MM-dd"))
    last = F.when(length == 10, first).when(length == 7, F.last_day(first)).otherwise(F.date_sub(F.add_months(first, 12), 1))
    a, b = F.unix_date(first).cast("bigint"), F.unix_date(last).cast("bigint")
    day = F.when(length == 10, a)
    low = F.when(op == "is", a).when(op == "isapprox", day - 2).when(op == "gt", day + 1).when(op == "gte", day).when(
        op.isin("lt", "lte") & day.isNotNull(), F.lit(-_FAR))
    high = F.when(op == "is", b).when(op == "isapprox", day + 2).when(op == "lt", day - 1).when(op == "lte", day).when(
        op.isin("gt", "gte") & day.isNotNull(), F.lit(_FAR))
    return low, high


def amount_range(op: Column, value: Column) -> tuple[Column, Column]:
    """Least and greatest cents that an amount condition allows; null when impossible."""
    def number(text: Column) -> Column:
        return F.when(text.rlike(r"^-?[0-9]{1,17}([.][0-9]+)?$"), text.cast("decimal(24,6)"))

    n = number(value)
    ends = [number(F.get_json_object(value, f"$.num{i}")) for i in (1, 2)]
    pair = ends[0].isNotNull() & ends[1].isNotNull()
    margin = F.floor(F.abs(n) * F.lit("0.075").cast("decimal(4,3)") + F.lit("0.5").cast("decimal(2,1)"))
    low = (
        F.when(op == "is", F.ceil(n)).when(op == "isapprox", F.ceil(n - margin)).when(op == "gt", F.floor(n) + 1)
        .when(op == "gte", F.ceil(n)).when(op.isin("lt", "lte") & n.isNotNull(), F.lit(-_FAR))
        .when((op == "isbetween") & pair, F.ceil(F.least(*ends)))
    )
    high = (
        F.when(op == "is", F.floor(n)).when(op == "isapprox", F.floor(n + margin)).when(op == "lt", F.ceil(n) - 1)
        .when(op == "lte", F.floor(n)).when(op.isin("gt", "gte") & n.isNotNull(), F.lit(_FAR))
        .when((op == "isbetween") & pair, F.floor(F.greatest(*ends)))
    )
    return low.cast("bigint"), high.cast("bigint")


def _index_keys() -> Column:
    """Keys of which a row passing this condition carries one; null when there are none."""
    days = F.col("high") - F.col("low")
    months = F.sequence(
        F.trunc(F.date_from_unix_date(F.col("low").cast("int")), "month"),
        F.date_from_unix_date(F.col("high").cast("int")), F.expr("INTERVAL 1 MONTH"),
    )
    by_month = (F.col("test") == "range") & (F.col("field") == "date") & days.between(0, _INDEXED_DAYS)
    return (
        F.when((F.col("test") == "one_of") & ~F.col("negated") & F.col("field").isin(_ID_FIELDS),
               F.transform("texts", lambda x: F.concat(F.col("field"), F.lit("="), x)))
        .when(by_month, F.transform(months, lambda m: F.concat(F.lit("month="), F.date_format(m, "yyyy-MM"))))
        .when((F.col("test") == "tags") & (F.size("texts") > 0), F.array(F.concat(F.lit("tag="), F.col("texts")[0])))
    )


def compile_filters(filters: DataFrame, payees: DataFrame, categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(budget_id, filter_id, match_any, conditions, keys)`` of every live filter.

    Conditions with an impossible value, an unknown field or an unknown
    operation are left out.
    """
    alive = filters.where(not_true("tombstone")).withColumnRenamed("id", "filter_id")
    c = alive.select(*_FILTER, F.posexplode("conditions").alias("n", "c")).select(*_FILTER, "n", "c.*")
    field, op, value = F.col("field"), F.col("op"), F.col("value")
    text = F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v")
    is_name = op.isin("contains", "doesNotContain") & field.isin(_ID_FIELDS) & (F.length(text) > 0)
    is_side = op.isin("onBudget", "offBudget") & (field == "account")
    c = c.withColumns({"text": text, "by_name": F.coalesce(is_name | is_side, F.lit(False))})
    fits = F.when(F.col("op") == "onBudget", ~F.col("off")).when(F.col("op") == "offBudget", F.col("off")).otherwise(
        F.col("name").contains(F.col("needle"))
    )
    found = (
        c.where("by_name").withColumn("needle", fold_text(F.col("text")))
        .join(_named_things(payees, categories, accounts), ["budget_id", "field"]).where(fits)
        .groupBy(*_FILTER, "n").agg(F.collect_set("thing").alias("found"))
    )
    c = c.join(found, [*_FILTER, "n"], "left")

    listed = F.when(value.startswith("["), F.from_json(value, "array<string>"))
    is_id, is_notes = field.isin(_ID_FIELDS), field == "notes"
    single, many = op.isin("is", "isNot"), op.isin("oneOf", "notOneOf")
    no_value = F.coalesce(value == "null", F.lit(True))
    test = (
        F.when(F.col("by_name"), F.lit("one_of"))
        .when(is_id & single & no_value, F.lit("missing"))
        .when((is_id | is_notes) & single & (no_value | text.isNotNull()), F.lit("one_of"))
        .when((is_id | is_notes) & many & listed.isNotNull(), F.lit("one_of"))
        .when(is_notes & op.isin("contains", "doesNotContain") & (F.length(text) > 0), F.lit("contains"))
        .when(is_notes & (op == "hasTags") & (F.length(text) > 0), F.lit("tags"))
        .when(field.isin("date", "amount"), F.lit("range"))
    )
    texts = (
        F.when(F.col("by_name"), F.coalesce("found", F.array().cast("array<string>")))
        .when(many, F.when(is_notes, F.transform(listed, F.lower)).otherwise(listed))
        .when(op == "hasTags", F.array_distinct(note_tags(text)))
        .when(op.isin("contains", "doesNotContain"), F.array(fold_text(text)))
        .otherwise(F.array(F.when(is_notes, F.lower(F.coalesce(text, F.lit("")))).otherwise(text)))
    )
    # An empty list matches nothing, whichever way it is asked.
    negated = op.isin("isNot", "notOneOf", "doesNotContain") & ~(many & (F.size(listed) == 0))
    dates, amounts = date_range(op, text), amount_range(op, value)
    ends = [F.when(field == "date", d).when(field == "amount", a) for d, a in zip(dates, amounts)]
    flow = F.when(F.get_json_object("options", "$.outflow") == "true", F.lit("out")).when(
        F.get_json_object("options", "$.inflow") == "true", F.lit("in"))
    c = c.select(
        *_FILTER, "field", test.alias("test"), F.coalesce(negated, F.lit(False)).alias("negated"),
        texts.alias("texts"), ends[0].alias("low"), ends[1].alias("high"), flow.alias("flow"),
    ).where(F.col("test").isNotNull() & ((F.col("test") != "range") | (F.col("low").isNotNull() & F.col("high").isNotNull())))
    c = c.withColumn("keys", _index_keys()).groupBy(*_FILTER).agg(
        F.collect_list(F.struct("field", "test", "negated", "texts", "low", "high", "flow")).alias("conditions"),
        F.collect_list("keys").alias("_indexed"),
        F.min(F.when(F.col("keys").isNotNull(), F.struct(F.size("keys").alias("n"), F.col("keys").alias("keys")))).alias("_best"),
    )
    everywhere = F.array(F.lit("*"))
    match_any = F.coalesce(F.col("conditions_op") == "or", F.lit(False))
    # All conditions must hold: one with few keys suffices.  Any may hold: each needs keys of its own.
    keys = F.when(match_any, F.when(F.size("_indexed") == F.size("conditions"), F.array_distinct(F.flatten("_indexed")))).otherwise(
        F.col("_best.keys"))
    heads = alive.select(*_FILTER, match_any.alias("match_any"), "conditions_op")
    return heads.join(c, _FILTER, "left").select(*_FILTER, "match_any", "conditions", F.coalesce(keys, everywhere).alias("keys"))


def _holds(c: Column) -> Column:
    """Whether the row at hand passes the condition ``c``."""
    field, test, negated = c["field"], c["test"], c["negated"]
    value = (
        F.when(field == "payee", F.col("payee")).when(field == "category", F.col("category"))
        .when(field == "account", F.col("account")).otherwise(F.col("_notes"))
    )
    amount = F.when(c["flow"].isNull(), F.col("amount")).when(
        (c["flow"] == "out") & (F.col("amount") < 0), -F.col("amount")).when(
        (c["flow"] == "in") & (F.col("amount") > 0), F.col("amount"))
    number = F.when(field == "date", F.unix_date("date").cast("bigint")).otherwise(amount)
    uncategorized = (field != "category") | (~F.col("is_parent") & (negated | F.col("transfer_id").isNull()))
    return (
        F.when(test == "one_of", F.coalesce(F.array_contains(c["texts"], value), F.lit(False)) != negated)
        .when(test == "missing", (value.isNull() != negated) & uncategorized)
        .when(test == "contains", F.col("_folded").contains(c["texts"][0]) != negated)
        .when(test == "tags", F.size(F.array_except(c["texts"], F.col("_tags"))) == 0)
        .otherwise(F.coalesce(number.between(c["low"], c["high"]), F.lit(False)))
    )


def filter_matches(resolved: DataFrame, compiled: DataFrame) -> DataFrame:
    """Every filter's matching rows with their whole split families.

    One row ``(budget_id, filter_id, id, matched)`` per filter and member of a
    family (a split parent and its children, or a single row) in which some
    row matches; ``matched`` tells whether this row does.
    """
    family = F.when(F.col("is_child"), F.col("parent_id")).otherwise(F.col("id"))
    notes = F.coalesce("notes", F.lit(""))
    rows = resolved.select(
        "budget_id", "id", family.alias("family"), "is_parent", "transfer_id", "payee", "category", "account",
        "date", "amount", F.lower(notes).alias("_notes"), fold_text(notes).alias("_folded"),
        F.array_distinct(note_tags(notes)).alias("_tags"),
    )
    own = [F.lit("*"), F.concat(F.lit("month="), F.date_format("date", "yyyy-MM"))]
    own += [F.concat(F.lit(f"{f}="), F.col(f)) for f in _ID_FIELDS]
    keys = F.concat(F.array_compact(F.array(*own)), F.transform("_tags", lambda t: F.concat(F.lit("tag="), t)))
    index = compiled.withColumn("key", F.explode("keys")).drop("keys")
    met = rows.withColumn("key", F.explode(keys)).join(index, ["budget_id", "key"])
    passes = F.col("conditions").isNull() | F.when(F.col("match_any"), F.exists("conditions", _holds)).otherwise(
        F.forall("conditions", _holds))
    hits = met.where(passes).groupBy(*_FILTER, "family").agg(F.collect_set("id").alias("hits"))
    members = resolved.select("budget_id", "id", family.alias("family"))
    return members.join(hits, ["budget_id", "family"]).select(
        *_FILTER, "id", F.array_contains("hits", F.col("id")).alias("matched")
    )
