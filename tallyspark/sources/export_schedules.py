"""Scheduled transactions of another budgeting app's exports, as schedules and their rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import empty_to_null
from tallyspark.sources.budget_export import cents

_LEG = "scheduled_transaction_id:string, amount:bigint, memo:string, payee_id:string, category_id:string, deleted:boolean"
_ENTRY = (
    "id:string, date_first:date, date_next:date, frequency:string, amount:bigint, memo:string, account_id:string, "
    "payee_id:string, category_id:string, transfer_account_id:string, deleted:boolean"
)
SCHEMA = (
    "accounts array<struct<id:string, deleted:boolean>>, categories array<struct<id:string, deleted:boolean>>, "
    "payees array<struct<id:string, transfer_account_id:string, deleted:boolean>>, "
    f"scheduled_transactions array<struct<{_ENTRY}>>, scheduled_subtransactions array<struct<{_LEG}>>"
)

# Conditions and actions as the rules table stores them.
_RULE_PARTS = "array<struct<field:string, op:string, value:string, options:string>>"

# The app's frequencies as a unit and a number of units.
FREQUENCIES = {
    "daily": ("daily", 1), "weekly": ("weekly", 1), "everyOtherWeek": ("weekly", 2), "every4Weeks": ("weekly", 4),
    "monthly": ("monthly", 1), "twiceAMonth": ("monthly", 1), "everyOtherMonth": ("monthly", 2), "every3Months": ("monthly", 3),
    "every4Months": ("monthly", 4), "twiceAYear": ("monthly", 6), "yearly": ("yearly", 1), "everyOtherYear": ("yearly", 2),
}


def _alive(items: str) -> Column:
    return F.filter(items, lambda x: ~F.coalesce(x["deleted"], F.lit(False)))


def _unique_names(entries: Column) -> Column:
    """The entries' names in order; one already taken gets the next free number."""
    def is_taken(taken: Column, name: Column) -> Column:
        return F.coalesce(F.array_contains(taken, name), F.lit(False))

    def named(taken: Column, e: Column) -> Column:
        memo = empty_to_null(e["memo"])
        numbered = F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda k: F.concat(memo, F.lit(" ("), k.cast("string"), F.lit(")")))
        free = F.filter(numbered, lambda n: ~is_taken(taken, n))
        return F.array_append(taken, F.when(is_taken(taken, memo), F.get(free, F.lit(0))).otherwise(memo))

    return F.aggregate(entries, F.array().cast("array<string>"), named)


def export_schedules(documents: DataFrame) -> DataFrame:
    """One row per scheduled transaction of the exports among ``documents``.

    Each export lists its accounts, payees, categories and schedules in one
    document, so all look-ups stay within that row and nothing is shuffled.
    Entries that are deleted, or whose account or payee is deleted or missing,
    are left out.  ``memo`` and ``legs`` are what the schedule's rule sets.
    """
    d = documents.where((F.col("kind") == "export") & F.col("month").isNull()).select(
        F.col("origin").alias("export_id"), F.from_json("content", SCHEMA).alias("x")).select("export_id", "x.*")
    d = d.select(
        "export_id", _alive("scheduled_transactions").alias("entries"), _alive("payees").alias("payees"),
        F.transform(_alive("accounts"), lambda a: a["id"]).alias("accounts"),
        F.transform(_alive("categories"), lambda c: c["id"]).alias("categories"),
        _alive("scheduled_subtransactions").alias("legs"),
    )

    def payee(e: Column) -> Column:
        fits = F.filter("payees", lambda p: F.when(
            e["transfer_account_id"].isNotNull(), p["transfer_account_id"] == e["transfer_account_id"]
        ).otherwise(p["id"] == e["payee_id"]))
        return F.try_element_at(fits, F.lit(1))["id"]

    known = F.filter("entries", lambda e: F.array_contains("accounts", e["account_id"]) & payee(e).isNotNull())
    d = d.withColumn("entries", known).withColumn("names", _unique_names(F.col("entries")))
    t = d.select("*", F.posexplode("entries").alias("n", "e")).select(
        "export_id", "payees", "categories", F.col("names")[F.col("n")].alias("name"), "e",
        F.filter("legs", lambda s: s["scheduled_transaction_id"] == F.col("e.id")).alias("legs"),
    )
    units = F.create_map(*[F.lit(x) for k, (unit, _) in FREQUENCIES.items() for x in (k, unit)])
    counts = F.create_map(*[F.lit(x) for k, (_, count) in FREQUENCIES.items() for x in (k, count)])
    unit, start = units[F.col("e.frequency")], F.when(F.col("e.frequency") == "never", F.col("e.date_next")).otherwise(F.col("e.date_first"))

    def month_day(day: Column) -> Column:
        return F.when(F.dayofmonth(day) == 31, F.lit(-1)).otherwise(F.dayofmonth(day))

    days = F.when(F.col("e.frequency") == "twiceAMonth", F.array(month_day(start), month_day(F.date_add(start, 15)))).when(
        (unit == "monthly") & (F.dayofmonth(start) == 31), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>"))
    plain = (F.size("legs") == 0) & F.col("e.transfer_account_id").isNull()
    return t.select(
        "export_id", F.col("e.id").alias("scheduled_id"), "name", F.col("e.account_id").alias("account"), payee(F.col("e")).alias("payee"),
        cents(F.col("e.amount")).alias("amount"), unit.alias("frequency"), counts[F.col("e.frequency")].alias("interval"),
        days.alias("days"), start.alias("start"),
        F.when(plain & F.array_contains("categories", F.col("e.category_id")), F.col("e.category_id")).alias("category"),
        F.transform("legs", lambda s: cents(s["amount"])).alias("split_amounts"),
        empty_to_null(F.col("e.memo")).alias("memo"),
        F.transform("legs", lambda s: F.struct(
            cents(s["amount"]).alias("amount"), empty_to_null(s["memo"]).alias("memo"),
            F.when(F.array_contains("categories", s["category_id"]), s["category_id"]).alias("category"),
        )).alias("legs"),
    )


def _action(op: str, field: str | None, value: Column, leg: Column | None = None) -> Column:
    """A rule action as stored (value and options are JSON text), or null without a value."""
    options = F.lit(None).cast("string")
    if leg is not None:
        method = ',"method":"fixed-amount"' if op == "set-split-amount" else ""
        options = F.concat(F.lit('{"splitIndex":'), leg.cast("string"), F.lit(method + "}"))
    return F.when(value.isNotNull(), F.struct(
        F.lit(field).cast("string").alias("field"), F.lit(op).alias("op"), value.alias("value"), options.alias("options")))


def _json_text(text: Column) -> Column:
    """``text`` as a JSON string."""
    field = F.to_json(F.struct(text.alias("v")))
    return F.when(text.isNotNull(), F.regexp_extract(field, r'(?s)^\{"v":(.*)\}$', 1))


def schedule_rules(schedules: DataFrame) -> DataFrame:
    """One rule per schedule, setting its category, notes and split legs."""
    condition = F.struct(F.lit("payee").alias("field"), F.lit("is").alias("op"), _json_text(F.col("payee")).alias("value"),
                         F.lit(None).cast("string").alias("options"))
    own = F.array(
        _action("link-schedule", None, _json_text(F.col("scheduled_id"))),
        _action("set", "category", _json_text(F.col("category"))), _action("set", "notes", _json_text(F.col("memo"))),
    )
    legs = F.flatten(F.transform("legs", lambda s, i: F.array(
        _action("set-split-amount", None, s["amount"].cast("string"), i + 1),
        _action("set", "notes", _json_text(s["memo"]), i + 1), _action("set", "category", _json_text(s["category"]), i + 1),
    )))
    return schedules.select(
        F.concat(F.lit("rule-"), F.col("scheduled_id")).alias("id"), F.col("export_id").alias("budget_id"),
        F.lit(None).cast("string").alias("stage"), F.lit("and").alias("conditions_op"),
        F.array(condition).cast(_RULE_PARTS).alias("conditions"),
        F.array_compact(F.concat(own, legs)).cast(_RULE_PARTS).alias("actions"),
    )
