"""The rules fold against a plain interpreter on hand-built rules and rows."""

from __future__ import annotations

import datetime as dt
import json
import re

from tallyspark.operators.rules import apply_rules, rank_rules, rule_programs

RULES = "id string, budget_id string, stage string, conditions_op string, conditions array<struct<field:string,op:string,value:string,options:string>>, actions array<struct<field:string,op:string,value:string,options:string>>, tombstone boolean"
SCHEDULES = "id string, budget_id string, rule string, tombstone boolean"
TX = "budget_id string, id string, account string, payee string, category string, imported_payee string, notes string, amount long, date date, schedule string"


def c(field, op, value, options=None):
    return (field, op, json.dumps(value), options)


RULE_ROWS = [
    # Made-up rules for the test: a rename, two competing category rules, a
    # bad regular expression, an 'or' rule and one that only fires after an
    # earlier rule changed the payee.
    ("r1", "b", "pre", "and", [c("imported_payee", "contains", "market")], [c("payee", "set", "p-market")], False),
    ("r2", "b", None, "and", [c("payee", "is", "p-market")], [c("category", "set", "groceries")], False),
    ("r3", "b", None, "and", [c("payee", "is", "p-market"), c("amount", "isapprox", -10000)], [c("category", "set", "big-shop")], False),
    ("r4", "b", None, "and", [c("notes", "matches", "^(rent")], [c("category", "set", "never")], False),
    ("r5", "b", "post", "or", [c("notes", "matches", "^rent"), c("amount", "gt", 500000)], [("notes", "append-notes", json.dumps(" #auto"), None)], False),
    ("r6", "b", None, "and", [], [c("category", "set", "empty-rule")], False),
    ("r7", "b", None, "and", [c("account", "is", "acc")], [c("category", "set", "deleted-rule")], True),
]


def _interpret(rows, rules):
    """Rank as documented and apply rules one after the other."""
    score = {"is": 10, "isNot": 10, "oneOf": 9, "notOneOf": 9, "isapprox": 5, "isbetween": 5, "gt": 1, "gte": 1, "lt": 1, "lte": 1}
    exact = {"is", "isNot", "isapprox", "oneOf", "notOneOf"}
    live = [r for r in rules if not r[6] and r[2] in ("pre", None, "post")]

    def key(r):
        base = sum(score.get(x[1], 0) for x in r[4])
        if r[4] and all(x[1] in exact for x in r[4]):
            base *= 2
        return ({"pre": 0, None: 1, "post": 2}[r[2]], base, r[0])

    def holds(row, cond):
        field, op, value, _ = cond
        v = json.loads(value)
        if field == "amount":
            a = row["amount"]
            return {"is": a == v, "gt": a > v, "isapprox": abs(a - v) <= int(abs(v) * 0.075 + 0.5)}[op]
        t = (row[field] or "").lower()
        if op == "is":
            return t == v.lower()
        if op == "contains":
            return v.lower() in t
        if op == "matches":
            try:
                return re.search(v.lower(), t) is not None
            except re.error:
                return False
        raise AssertionError(op)

    out = {}
    for row in rows:
        state, fired = dict(row), []
        for r in sorted(live, key=key):
            conds = r[4]
            ok = bool(conds) and (any if r[3] == "or" else all)(holds(state, x) for x in conds)
            if ok:
                fired.append(r[0])
                for field, op, value, _ in r[5]:
                    if op == "set":
                        state[field] = json.loads(value)
                    elif op == "append-notes":
                        state["notes"] = (state["notes"] or "") + json.loads(value)
        changed = [f for f in ("account", "payee", "category", "notes", "schedule") if state[f] != row[f]]
        if changed:
            out[row["id"]] = (state["payee"], state["category"], state["notes"], changed, fired)
    return out


def test_rules_fold_matches_interpreter(spark):
    day = dt.date(2024, 5, 1)
    rows = [
        {"budget_id": "b", "id": "t1", "account": "acc", "payee": None, "category": None, "imported_payee": "SUPERMARKET 12", "notes": None, "amount": -10200, "date": day, "schedule": None},
        {"budget_id": "b", "id": "t2", "account": "acc", "payee": None, "category": None, "imported_payee": "Market hall", "notes": "rent May", "amount": -500, "date": day, "schedule": None},
        {"budget_id": "b", "id": "t3", "account": "acc", "payee": "other", "category": None, "imported_payee": None, "notes": None, "amount": 600000, "date": day, "schedule": None},
        {"budget_id": "b", "id": "t4", "account": "acc", "payee": "other", "category": "c", "imported_payee": "", "notes": "", "amount": 0, "date": day, "schedule": None},
    ]
    cols = ["budget_id", "id", "account", "payee", "category", "imported_payee", "notes", "amount", "date", "schedule"]
    tx = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], TX)
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    schedules = spark.createDataFrame([], SCHEDULES)
    got = {
        r["id"]: (r["payee"], r["category"], r["notes"], r["changed_fields"], r["rules_applied"])
        for r in apply_rules(tx, rule_programs(rules, schedules)).collect()
    }
    assert got == _interpret(rows, RULE_ROWS)
    assert got["t1"][1] == "big-shop"
    ranks = {r["rule_id"]: r["position"] for r in rank_rules(rules).collect()}
    assert "r7" not in ranks and ranks["r1"] == 1


def test_split_legs(spark):
    from tallyspark.operators.rules import split_by_rule

    def leg(i, method, value):
        return ("category", "set-split-amount", json.dumps(value), json.dumps({"splitIndex": i, "method": method}))

    rules = spark.createDataFrame(
        [
            # Made-up splitting rule: 10 dollars fixed, 50% of the rest, two remainder legs.
            ("s1", "b", None, "and", [c("payee", "is", "p")], [leg(1, "fixed-amount", 1000), leg(2, "fixed-percent", 50),
                                                                leg(3, "remainder", 0), leg(4, "remainder", 0)], False),
        ],
        RULES,
    )
    day = dt.date(2024, 1, 1)
    tx = spark.createDataFrame(
        [("b", "t1", "acc", "p", None, None, None, -10001, day, None), ("b", "t2", "acc", "q", None, None, None, -500, day, None)],
        TX,
    )
    legs = {(r["parent_id"], r["leg"]): r["amount"] for r in split_by_rule(tx, rule_programs(rules, spark.createDataFrame([], SCHEDULES))).collect()}
    # -10001: fixed -1000, left -9001, half is round(-4500.5) = -4500, rest -4501 split -2251 and -2250.
    assert legs == {("t1", 1): -1000, ("t1", 2): -4500, ("t1", 3): -2251, ("t1", 4): -2250}
    assert sum(legs.values()) == -10001


def test_conditions_and_actions_of_every_kind(spark):
    """Each made-up rule marks the rows it matches with its own id; the marks are known by hand."""
    rules, marks = [], {
        # rule: (condition, rows that match)
        "a-day": (c("date", "is", "2024-05-01"), "1"),
        "b-month": (c("date", "is", "2024-05"), "12"),
        "c-near": (c("date", "isapprox", "2024-05-03"), "1"),
        "d-after": (c("date", "gt", "2024-05-20"), "3"),
        "e-bad-day": (c("date", "is", "2024-13-77"), ""),
        "f-tag": (c("notes", "hasTags", "#Trip"), "2"),
        "g-on": (("account", "onBudget", None, None), "13"),
        "h-off": (("account", "offBudget", None, None), "2"),
        "i-no-payee": (c("payee", "is", None), "3"),
        "j-not": (c("payee", "isNot", "P1"), "23"),
        "k-not-in": (c("payee", "notOneOf", ["p1"]), "2"),
        "l-out": (c("amount", "gte", 500, '{"outflow":true}'), "1"),
        "m-between": (c("amount", "isbetween", {"num1": 900, "num2": -100}), "23"),
        "n-unknown": (c("colour", "is", "red"), ""),
        "o-no-text": (c("notes", "is", ""), "13"),
    }
    for rule, (condition, _) in marks.items():
        rules.append((rule, "b", "pre", "and", [condition], [("notes", "link-nothing", None, None), c("category", "set", rule)], False))
    # Runs last, on what an earlier rule set; its own values are typed, and a value that can't be read changes nothing.
    rules.append(("z", "b", "post", "and", [c("category", "oneOf", ["o-no-text"])],
                  [c("amount", "set", 77), c("date", "set", "2025-01-31"), c("cleared", "set", True), c("amount", "set", "many")], False))
    tx = spark.createDataFrame([
        ("b", "1", "in", "p1", None, None, None, -500, dt.date(2024, 5, 1), None),
        ("b", "2", "out", "p2", None, None, "sea #trip", 0, dt.date(2024, 5, 20), None),
        ("b", "3", "in", None, None, None, "", 900, dt.date(2024, 6, 1), None),
        ("other", "4", "in", "p1", None, None, None, -500, dt.date(2024, 5, 1), None),
    ], TX)
    accounts = spark.createDataFrame([("b", "in", None), ("b", "out", True)], "budget_id string, id string, offbudget boolean")
    programs = rule_programs(spark.createDataFrame(rules, RULES), spark.createDataFrame([], SCHEDULES), accounts)
    got = {r["id"]: r for r in apply_rules(tx, programs).collect()}
    fired = {rule: "".join(i for i in sorted(got) if rule in got[i]["rules_applied"]) for rule in marks}
    assert fired == {rule: rows for rule, (_, rows) in marks.items()}
    last = {i: max((r for r in got[i]["rules_applied"] if r != "z"), key=got[i]["rules_applied"].index) for i in got}
    for i, row in got.items():
        assert row["category"] == last[i]
        ran = last[i] == "o-no-text"
        assert ("z" in row["rules_applied"]) == ran
        if ran:
            assert (row["amount"], row["date"], row["cleared"]) == (77, dt.date(2025, 1, 31), True)


def test_linked_rows_run_their_own_schedule_only(spark):
    link = [("", "link-schedule", json.dumps("s1"), None), c("category", "set", "bill")]
    rules = spark.createDataFrame([
        ("r1", "b", None, "and", [c("payee", "is", "p")], link, False),
        ("r2", "b", None, "and", [c("payee", "is", "p")], [c("notes", "set", "other bill")], False),
    ], RULES)
    schedules = spark.createDataFrame([("s1", "b", "r1", False), ("s2", "b", "r2", None)], SCHEDULES)
    day = dt.date(2024, 5, 1)
    tx = spark.createDataFrame([
        ("b", "linked", "a", "someone", None, None, None, 1, day, "s1"),
        ("b", "free", "a", "p", None, None, None, 1, day, None),
    ], TX)
    got = {r["id"]: (r["schedule"], r["category"], r["notes"]) for r in apply_rules(tx, rule_programs(rules, schedules)).collect()}
    assert got == {"linked": ("s1", "bill", None), "free": ("s1", "bill", "other bill")}
