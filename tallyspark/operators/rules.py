"""Transaction rules: their order, and running them over rows.

Rules are data: arrays of condition and action structs.  Each budget's rules
are compiled once into typed tests and actions and filed under keys that a
matching row must carry, such as ``payee=<id>``.  A row tests only the rules
filed under its own keys.  The first rule that fires must fire on the row as it
came, so a row on which none does is done; the others run, in rank order, what
fired plus the rules that an earlier rule's result can set off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ledger import flag, not_true
from tallyspark.operators.saved_filters import amount_range, date_range

# Condition weights for the specificity score.
OP_SCORES = {
    "is": 10, "isNot": 10, "oneOf": 9, "notOneOf": 9, "isapprox": 5, "isbetween": 5,
    "gt": 1, "gte": 1, "lt": 1, "lte": 1,
}
# A rule whose every condition uses one of these ops scores double.
EXACT_OPS = ["is", "isNot", "isapprox", "oneOf", "notOneOf"]
STAGES = {"pre": 0, None: 1, "post": 2}


def rank_rules(rules: DataFrame) -> DataFrame:
    """``(budget_id, rule_id, stage_order, score, position)``; later
    positions run later and win."""
    conds = F.coalesce(F.col("conditions"), F.array())

    def weight(c):
        return F.coalesce(*[F.when(c["op"] == op, F.lit(v)) for op, v in OP_SCORES.items()], F.lit(0))

    base = F.aggregate(conds, F.lit(0), lambda acc, c: acc + weight(c))
    exact = (F.size(conds) > 0) & F.forall(conds, lambda c: c["op"].isin(*EXACT_OPS))
    stage = F.when(F.col("stage").isNull(), F.lit(1)).when(F.col("stage") == "pre", F.lit(0)).when(
        F.col("stage") == "post", F.lit(2)
    )
    t = rules.where(not_true("tombstone")).select(
        "budget_id", F.col("id").alias("rule_id"), stage.cast("int").alias("stage_order"),
        F.when(exact, base * 2).otherwise(base).cast("int").alias("score"),
    ).where(F.col("stage_order").isNotNull())
    w = Window.partitionBy("budget_id").orderBy("stage_order", "score", "rule_id")
    return t.withColumn("position", F.row_number().over(w).cast("int"))


# Row fields by how conditions read them; nulls in texts count as empty.
ID_FIELDS = ["payee", "category", "account", "schedule"]
TEXT_FIELDS = ["imported_payee", "notes"]
# Fields that a rule can change, in the order in which changes are reported.
SET_FIELDS = ["account", "payee", "category", "notes", "schedule", "amount", "date", "cleared"]
ROW_FIELDS = ["id", "imported_payee", *SET_FIELDS]


def json_text(v: Column) -> Column:
    """The text of a JSON scalar value (a quoted string loses its quotes, JSON's
    null is null); text that is not JSON is returned as it is."""
    parsed = F.try_element_at(F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>"), F.lit(1))
    return F.when(F.trim(v) != "null", F.coalesce(parsed, v))


def _typed_condition(c: Column, on_budget: Column, off_budget: Column) -> Column:
    """One stored condition as a test with ready values; ``test`` is null when it can never hold."""
    field, op, v = c["field"], c["op"], c["value"]
    text = F.lower(json_text(v))
    none = F.array().cast("array<string>")
    many, single = op.isin("oneOf", "notOneOf"), op.isin("is", "isNot")
    side = op.isin("onBudget", "offBudget") & (field == "account")
    is_id, is_text = field.isin(ID_FIELDS), field.isin(TEXT_FIELDS)
    listed = F.coalesce(F.array_compact(F.transform(F.from_json(v, "array<string>"), F.lower)), none)
    texts = (
        F.when(op == "onBudget", F.coalesce(on_budget, none)).when(op == "offBudget", F.coalesce(off_budget, none))
        .when(many, listed).otherwise(F.array(F.coalesce(text, F.lit(""))))
    )
    plain_op = F.when(op == "isNot", F.lit("is")).otherwise(op)
    dates, amounts = date_range(plain_op, json_text(v)), amount_range(plain_op, v)
    low, high = [F.when(field == "date", d).when(field == "amount", a) for d, a in zip(dates, amounts)]
    compiles = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), text).isNotNull()
    test = (
        F.when(field.isin("date", "amount"), F.when(low.isNotNull() & high.isNotNull(), F.lit("range")))
        .when(~is_id & ~is_text, F.lit(None))
        .when(single & is_id & text.isNull(), F.lit("missing"))
        .when(single | many | side, F.lit("one_of"))
        .when(op.isin("contains", "doesNotContain", "hasTags") & text.isNotNull(), F.lit("contains"))
        .when((op == "matches") & compiles, F.lit("matches"))
    )
    flow = F.when(F.get_json_object(c["options"], "$.outflow") == "true", F.lit("out")).when(
        F.get_json_object(c["options"], "$.inflow") == "true", F.lit("in"))
    return F.struct(
        field.alias("field"), test.alias("test"),
        F.coalesce(op.isin("isNot", "notOneOf", "doesNotContain"), F.lit(False)).alias("negated"),
        F.coalesce(op == "isNot", F.lit(False)).alias("if_null"),
        texts.alias("texts"), low.alias("low"), high.alias("high"), flow.alias("flow"),
    )


def _typed_action(a: Column) -> Column:
    """One stored action with its value read as text, number and day."""
    text = json_text(a["value"])
    field = F.when(a["op"] == "link-schedule", F.lit("schedule")).when(
        a["op"].isin("append-notes", "prepend-notes"), F.lit("notes")).otherwise(a["field"])
    op = F.when(a["op"] == "link-schedule", F.lit("set")).otherwise(a["op"])
    return F.struct(
        op.alias("op"), field.alias("field"), text.alias("text"), text.try_cast("bigint").alias("number"),
        F.try_to_date(text, "yyyy-MM-dd").alias("day"), text.try_cast("boolean").alias("yes"),
    )


def _split_leg(a: Column) -> Column:
    opts = F.from_json(a["options"], "struct<splitIndex:int,method:string>")
    return F.struct(
        opts["splitIndex"].alias("leg"), opts["method"].alias("method"),
        json_text(a["value"]).try_cast("double").alias("value"),
    )


def _index_keys(conds: Column, match_any: Column) -> Column:
    """Keys of which a row that fulfils the conditions carries one; ``*`` is carried by every row."""
    def narrowing(c):
        rank = F.when(c["field"] == "payee", 0).when(c["field"] == "category", 1).otherwise(2)
        keys = F.transform(c["texts"], lambda t: F.concat(c["field"], F.lit("="), t))
        usable = (c["test"] == "one_of") & ~c["negated"] & c["field"].isin("payee", "category", "account")
        return F.when(usable, F.struct(rank.alias("rank"), F.size(keys).alias("n"), keys.alias("keys")))

    found = F.transform(conds, narrowing)
    # All must hold: the most telling condition suffices.  Any may hold: each needs keys of its own.
    each = F.when(F.forall(found, lambda k: k.isNotNull()), F.array_distinct(F.flatten(F.transform(found, lambda k: k["keys"]))))
    keys = F.when(match_any, each).otherwise(F.array_min(F.array_compact(found))["keys"])
    return F.when(F.size(conds) == 0, F.array().cast("array<string>")).otherwise(F.coalesce(keys, F.array(F.lit("*"))))


def rule_programs(rules: DataFrame, schedules: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Each budget's live rules, compiled: ``(budget_id, filed, woken)``.

    ``filed`` maps a key to the rules that rows with this key may match.
    ``woken`` lists the rules that can start to match after another rule has
    changed the row.  ``accounts`` is needed for conditions on whether an
    account is on budget; without it they never hold.  Conditions with an
    unknown field, an impossible value or an invalid pattern never hold.
    """
    owners = schedules.where(not_true("tombstone")).groupBy("budget_id", F.col("rule").alias("rule_id")).agg(
        F.min("id").alias("owner_schedule"))
    r = (
        rules.withColumnRenamed("id", "rule_id").join(rank_rules(rules), ["budget_id", "rule_id"])
        .join(owners, ["budget_id", "rule_id"], "left")
    )
    if accounts is None:
        r = r.withColumns({"_on": F.lit(None).cast("array<string>"), "_off": F.lit(None).cast("array<string>")})
    else:
        sides = accounts.groupBy("budget_id").agg(
            F.collect_set(F.when(~flag("offbudget"), F.lower("id"))).alias("_on"),
            F.collect_set(F.when(flag("offbudget"), F.lower("id"))).alias("_off"),
        )
        r = r.join(sides, "budget_id", "left")
    actions = F.coalesce("actions", F.array())
    r = r.select(
        "budget_id", "position", "rule_id", "owner_schedule",
        F.coalesce(F.col("conditions_op") == "or", F.lit(False)).alias("match_any"),
        F.transform(F.coalesce("conditions", F.array()), lambda c: _typed_condition(c, F.col("_on"), F.col("_off"))).alias("conds"),
        F.transform(F.filter(actions, lambda a: a["op"] != "set-split-amount"), _typed_action).alias("actions"),
        F.transform(F.filter(actions, lambda a: a["op"] == "set-split-amount"), _split_leg).alias("legs"),
    )

    written = r.select("budget_id", F.explode("actions").alias("a")).groupBy("budget_id").agg(
        F.collect_set("a.field").alias("_fields"),
        F.collect_set(F.concat("a.field", F.lit("="), F.lower(F.coalesce("a.text", F.lit(""))))).alias("_values"),
    )

    def can_wake(c):
        exact = (c["test"] == "one_of") & ~c["negated"] & c["field"].isin(ID_FIELDS)
        values = F.transform(c["texts"], lambda t: F.concat(c["field"], F.lit("="), t))
        return F.array_contains("_fields", c["field"]) & (~exact | F.arrays_overlap(values, F.col("_values")))

    r = r.join(written, "budget_id", "left").withColumn("woken", F.coalesce(F.exists("conds", can_wake), F.lit(False)))
    keys = F.concat(
        _index_keys(F.col("conds"), F.col("match_any")),
        F.array_compact(F.array(F.concat(F.lit("schedule="), F.lower("owner_schedule")))),
    )
    rule = F.struct("position", "rule_id", "match_any", "conds", "actions", "legs", "owner_schedule", "woken")
    r = r.select("budget_id", keys.alias("keys"), rule.alias("rule"))
    filed = r.select("budget_id", F.explode("keys").alias("key"), "rule").groupBy("budget_id", "key").agg(
        F.collect_list("rule").alias("rules"))
    filed = filed.groupBy("budget_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "rules"))).alias("filed"))
    woken = r.groupBy("budget_id").agg(F.collect_list(F.when(F.col("rule.woken"), F.col("rule"))).alias("woken"))
    return filed.join(woken, "budget_id")


def _holds(row: Column, c: Column) -> Column:
    """Whether the row, in its present state, passes the condition ``c``."""
    field, test, amount = c["field"], c["test"], row["amount"]
    text = F.lower(F.coalesce(
        *[F.when(field == f, row[f]) for f in ID_FIELDS],
        *[F.when(field == f, F.coalesce(row[f], F.lit(""))) for f in TEXT_FIELDS],
    ))
    flowing = F.when(c["flow"].isNull(), amount).when((c["flow"] == "out") & (amount <= 0), -amount).when(
        (c["flow"] == "in") & (amount >= 0), amount)
    number = F.when(field == "date", F.unix_date(row["date"]).cast("bigint")).otherwise(flowing)
    return (
        F.when(test == "one_of", F.coalesce(F.array_contains(c["texts"], text) != c["negated"], c["if_null"]))
        .when(test == "range", F.coalesce(number.between(c["low"], c["high"]) != c["negated"], F.lit(False)))
        .when(test == "contains", F.coalesce(text.contains(c["texts"][0]) != c["negated"], F.lit(False)))
        .when(test == "matches", F.coalesce(F.rlike(text, c["texts"][0]), F.lit(False)))
        .when(test == "missing", text.isNull() != c["negated"])
        .otherwise(F.lit(False))
    )


def _apply_action(row: Column, a: Column) -> Column:
    """The row state after one action.  Numbers, days and flags that can't be read leave the field as it is."""
    sets = a["op"] == "set"
    typed = {"amount": a["number"], "date": a["day"], "cleared": a["yes"]}
    out = {}
    for f in SET_FIELDS:
        value = F.coalesce(typed[f], row[f]) if f in typed else a["text"]
        out[f] = F.when(sets & (a["field"] == f), value).otherwise(row[f])
    notes, added = F.coalesce(row["notes"], F.lit("")), F.coalesce(a["text"], F.lit(""))
    out["notes"] = F.when(a["op"] == "append-notes", F.concat(notes, added)).when(
        a["op"] == "prepend-notes", F.concat(added, notes)).otherwise(out["notes"])
    return F.struct(
        *[out.get(f, row[f]).alias(f) for f in ROW_FIELDS],
        (row["deleted"] | (a["op"] == "delete-transaction")).alias("deleted"),
        *[row[f].alias(f) for f in ("applied", "split_rule", "legs")],
    )


def run_rules(tx: DataFrame, programs: DataFrame) -> DataFrame:
    """``(budget_id, before, after)`` of every row on which a rule fires.

    Rules run in rank order, each seeing the results of the earlier ones.  A
    row linked to a schedule always runs that schedule's rule and skips the
    rules of other schedules.  A budget with very many rows is split by
    Spark's skew join, as its rules are one small row.
    """
    if "cleared" not in tx.columns:
        tx = tx.withColumn("cleared", F.lit(None).cast("boolean"))
    t = tx.join(programs, "budget_id")
    legs = t.schema["woken"].dataType.elementType["legs"].dataType
    start = F.struct(
        *[F.col(f).alias(f) for f in ROW_FIELDS], F.lit(False).alias("deleted"),
        F.array().cast("array<string>").alias("applied"), F.lit(None).cast("string").alias("split_rule"),
        F.lit(None).cast(legs).alias("legs"),
    )
    linked = F.col("schedule").isNotNull()

    def fires(state, rule):
        own = linked & rule["owner_schedule"].eqNullSafe(F.col("schedule"))
        passes = F.when(rule["match_any"], F.exists(rule["conds"], lambda c: _holds(state, c))).otherwise(
            (F.size(rule["conds"]) > 0) & F.forall(rule["conds"], lambda c: _holds(state, c)))
        return own | (~(linked & rule["owner_schedule"].isNotNull()) & passes)

    def step(state, rule):
        splits = F.size(rule["legs"]) > 0
        noted = F.struct(
            *[state[f].alias(f) for f in (*ROW_FIELDS, "deleted")],
            F.array_append(state["applied"], rule["rule_id"]).alias("applied"),
            F.when(splits, rule["rule_id"]).otherwise(state["split_rule"]).alias("split_rule"),
            F.when(splits, rule["legs"]).otherwise(state["legs"]).alias("legs"),
        )
        return F.when(fires(state, rule), F.aggregate(rule["actions"], noted, _apply_action)).otherwise(state)

    def once(value):
        # Spark would compute a plain column again for every field read from it; a generator's output is computed once.
        return F.explode(F.array(value))

    keys = [F.lit("*")] + [F.concat(F.lit(f"{f}="), F.lower(F.col(f))) for f in ID_FIELDS]
    met = F.flatten(F.array_compact(F.array(*[F.try_element_at("filed", k) for k in keys])))
    hit = t.select("budget_id", "schedule", "woken", start.alias("before"), met.alias("_met")).select(
        "budget_id", "schedule", "woken", "before", once(F.filter("_met", lambda r: fires(F.col("before"), r))).alias("_hits")
    ).where(F.size("_hits") > 0)
    program = F.array_sort(F.concat(F.array_distinct(F.filter("_hits", lambda r: ~r["woken"])), F.col("woken")))
    return hit.select("budget_id", "before", once(F.aggregate(program, F.col("before"), step)).alias("after"))


def apply_rules(tx: DataFrame, programs: DataFrame) -> DataFrame:
    """Run each budget's rules over its rows and return every row that they
    changed, with the new values, the changed field names and the rules that fired.

    ``tx`` has ``budget_id, id, account, payee, category, imported_payee,
    notes, amount, date, schedule`` and, if known, ``cleared``.
    """
    out = run_rules(tx, programs)
    changed = F.array_compact(F.array(
        *[F.when(~F.col(f"after.{f}").eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in SET_FIELDS],
        F.when(F.col("after.deleted"), F.lit("deleted")),
    ))
    return out.select(
        "budget_id", "after.id", *[f"after.{f}" for f in SET_FIELDS], "after.deleted",
        changed.alias("changed_fields"), F.col("after.applied").alias("rules_applied"),
    ).where(F.size("changed_fields") > 0)


def split_by_rule(tx: DataFrame, programs: DataFrame) -> DataFrame:
    """Split legs of every top-level row on which a splitting rule fires.

    Rules run as in ``apply_rules``, so a splitting rule sees what earlier
    rules changed; the last one that fires decides.  Fixed amounts come first,
    percentages are taken of what is then left, and remainder legs share the
    rest equally with the last absorbing the rounding.  Output
    ``(budget_id, parent_id, rule_id, leg, method, amount)``; the legs add up
    to the parent amount whenever the rule has a remainder leg.
    """
    chosen = run_rules(tx, programs).where(F.size("after.legs") > 0)
    legs = chosen.select(
        "budget_id", F.col("after.id").alias("parent_id"), "after.amount", F.col("after.split_rule").alias("rule_id"),
        F.posexplode("after.legs").alias("_pos", "_leg"),
    ).select("budget_id", "parent_id", "amount", "rule_id", "_pos", "_leg.*")
    fam = Window.partitionBy("budget_id", "parent_id")
    sign = F.when(F.col("amount") < 0, F.lit(-1)).otherwise(F.lit(1))
    fixed = F.when(F.col("method") == "fixed-amount", F.col("value") * sign).otherwise(F.lit(0.0))
    legs = legs.withColumn("_fixed", fixed).withColumn("_left", F.col("amount") - F.sum("_fixed").over(fam))
    pct = F.when(F.col("method") == "fixed-percent", F.floor(F.col("_left") * F.col("value") / 100 + 0.5)).otherwise(F.lit(0.0))
    legs = legs.withColumn("_pct", pct).withColumn(
        "_rest", F.col("_left") - F.sum("_pct").over(fam)
    ).withColumn("_n_rem", F.count(F.when(F.col("method") == "remainder", 1)).over(fam))
    rem_order = Window.partitionBy("budget_id", "parent_id", (F.col("method") == "remainder")).orderBy("leg", "_pos")
    legs = legs.withColumn("_ri", F.row_number().over(rem_order))
    share = F.floor(F.col("_rest") / F.col("_n_rem"))
    remainder = F.when(F.col("_ri") == F.col("_n_rem"), F.col("_rest") - share * (F.col("_n_rem") - 1)).otherwise(share)
    amount = (
        F.when(F.col("method") == "fixed-amount", F.col("_fixed"))
        .when(F.col("method") == "fixed-percent", F.col("_pct"))
        .when(F.col("method") == "remainder", remainder)
    )
    return legs.select("budget_id", "parent_id", "rule_id", "leg", "method", amount.cast("bigint").alias("amount"))
