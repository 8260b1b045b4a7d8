"""Saved filters, transfer mirrors, holds and imported schedules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from tallyspark.operators import budget_requests as Q
from tallyspark.operators import saved_filters as S
from tallyspark.sources import export_schedules as X

LEDGER = (
    "id string, budget_id string, is_parent boolean, is_child boolean, parent_id string, account string, category string, "
    "amount bigint, payee string, notes string, date date, imported_id string, error string, imported_payee string, "
    "starting_balance_flag boolean, transfer_id string, sort_order double, cleared boolean, reconciled boolean, "
    "tombstone boolean, schedule string"
)
COLUMNS = [c.split()[0] for c in LEDGER.split(", ")]


def _ledger(spark, rows):
    base = {"budget_id": "b", "is_parent": False, "is_child": False, "account": "a1", "amount": -100, "date": dt.date(2024, 3, 5)}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in COLUMNS) for r in rows], LEDGER)


def _dimensions(spark):
    payees = spark.createDataFrame(
        [("b", "p1", "Café Noir", None), ("b", "to1", None, "a1"), ("b", "to2", None, "a2"), ("b", "to3", None, "a3")],
        "budget_id string, id string, name string, transfer_acct string")
    categories = spark.createDataFrame([("b", "c1", "Food")], "budget_id string, id string, name string")
    accounts = spark.createDataFrame(
        [("b", "a1", "Checking", False), ("b", "a2", "Savings", None), ("b", "a3", "House", True)],
        "budget_id string, id string, name string, offbudget boolean")
    return payees, categories, accounts


def test_conditions_of_saved_filters(spark):
    rows = _ledger(spark, [
        {"id": "t1", "payee": "p1", "category": "c1", "notes": "Crème #trip"},
        {"id": "t2", "payee": "to2", "amount": 250, "date": dt.date(2024, 2, 29)},
        {"id": "s", "is_parent": True, "amount": -900},
        {"id": "s1", "is_child": True, "parent_id": "s", "category": "c1", "amount": -900, "date": dt.date(2023, 12, 31)},
        {"id": "t3", "account": "a3", "amount": -107, "transfer_id": "t9", "notes": "#trips ##trip"},
    ])
    cases = {
        # filter: (how to combine, [(field, op, value, options)], ids that match themselves)
        "name": ("and", [("payee", "contains", '"CAFE"', None)], {"t1"}),
        "transfer": ("and", [("payee", "contains", '"saving"', None)], {"t2"}),
        "not_name": ("and", [("payee", "doesNotContain", '"cafe"', None)], {"t2", "s", "s1", "t3"}),
        "no_match_in_names": ("and", [("payee", "doesNotContain", '"zzz"', None)], {"t1", "t2", "s", "s1", "t3"}),
        "none_of_nothing": ("and", [("payee", "notOneOf", "[]", None)], set()),
        "one_of_nothing": ("or", [("payee", "oneOf", "[]", None), ("account", "is", '"a3"', None)], {"t3"}),
        "uncategorized": ("and", [("category", "is", "null", None)], {"t2"}),
        "categorized": ("and", [("category", "isNot", None, None)], {"t1", "s1"}),
        "month": ("and", [("date", "is", '"2024-02"', None)], {"t2"}),
        "year": ("and", [("date", "is", '"2023"', None)], {"s1"}),
        "no_such_day": ("and", [("date", "is", '"2024-02-31"', None), ("amount", "is", "250", None)], {"t2"}),
        "nothing_left": ("or", [("amount", "gt", '"many"', None), ("date", "gt", '"2024"', None)], {"t1", "t2", "s", "s1", "t3"}),
        "around": ("and", [("amount", "isapprox", "100", '{"outflow":true}')], {"t1", "t3"}),
        "between": ("and", [("amount", "isbetween", '{"num1":-100,"num2":-900}', None)], {"t1", "s", "s1", "t3"}),
        "inflow": ("and", [("amount", "gt", "-5000", '{"inflow":true}')], {"t2"}),
        "tags": ("and", [("notes", "hasTags", '"#trip"', None)], {"t1"}),
        "notes": ("or", [("notes", "contains", '"CREME"', None), ("account", "offBudget", None, None)], {"t1", "t3"}),
    }
    filters = spark.createDataFrame(
        [(name, "b", how, conditions, None) for name, (how, conditions, _) in cases.items()] + [("gone", "b", "and", [], True)],
        "id string, budget_id string, conditions_op string, "
        "conditions array<struct<field:string, op:string, value:string, options:string>>, tombstone boolean")
    found = S.filter_matches(rows, S.compile_filters(filters, *_dimensions(spark))).collect()
    for name, (_, _, expected) in cases.items():
        assert {r.id for r in found if r.filter_id == name and r.matched} == expected, name
    assert {(r.id, r.matched) for r in found if r.filter_id == "year"} == {("s", False), ("s1", True)}
    assert "gone" not in {r.filter_id for r in found}


def test_holds_stay_between_nothing_and_what_is_free(spark):
    month, other = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    summary = spark.createDataFrame(
        [("b", month, 0, 0, 0, 1000), ("b", other, 0, 0, 0, -50)],
        "budget_id string, month date, income bigint, budgeted bigint, overspent_prev bigint, to_budget bigint")
    asked = [("hold", 300), ("hold", None), ("hold", -500), ("hold", 400), ("reset", None), ("hold", 600), ("hold", 900), ("hold", -100)]
    requests = spark.createDataFrame(
        [("b", f"r{i}", kind, dt.datetime(2024, 5, 1 + i), m, amount) for i, (kind, amount) in enumerate(asked) for m in (month, other)],
        "budget_id string, id string, kind string, requested_at timestamp, date date, amount bigint")
    got = {r.month: (r.held, r.to_budget) for r in Q.hold_money(summary, requests).collect()}
    # Once all is held, nothing is left to work on, so the last request changes nothing.
    assert got == {month: (1000, 0), other: (0, -50)}


def test_schedules_of_an_export(spark):
    def entry(i, **more):
        return {"id": f"s{i}", "date_first": "2024-01-31", "date_next": "2024-06-30", "frequency": "monthly", "amount": -12345,
                "memo": "Rent", "account_id": "a", "payee_id": "p", "category_id": "c", "deleted": False, **more}

    document = {
        "accounts": [{"id": "a", "deleted": False}, {"id": "z", "deleted": True}],
        "categories": [{"id": "c", "deleted": False}, {"id": "d", "deleted": True}],
        "payees": [{"id": "p", "deleted": False}, {"id": "t", "transfer_account_id": "a2", "deleted": False}],
        "scheduled_transactions": [
            entry(0, memo=""), entry(1), entry(2, memo=None, frequency="never"), entry(3, category_id="d"), entry(4, memo="Rent (1)"),
            entry(5, deleted=True), entry(6, account_id="z"), entry(7, payee_id="q"),
            entry(8, transfer_account_id="a2", frequency="twiceAMonth", date_first="2024-01-16"), entry(9, frequency="every4Weeks"),
        ],
        "scheduled_subtransactions": [
            {"scheduled_transaction_id": "s9", "amount": -2345, "memo": 'a "b"', "category_id": "c", "deleted": False},
            {"scheduled_transaction_id": "s9", "amount": -10000, "category_id": "d", "deleted": False},
            {"scheduled_transaction_id": "s9", "amount": -1, "deleted": True},
        ],
    }
    documents = spark.createDataFrame([("export", "e", None, json.dumps(document))], "kind string, origin string, month date, content string")
    schedules = X.export_schedules(documents)
    got = {r.scheduled_id: r for r in schedules.collect()}
    assert {i: r.name for i, r in got.items()} == {
        "s0": None, "s1": "Rent", "s2": None, "s3": "Rent (1)", "s4": "Rent (1) (1)", "s8": "Rent (2)", "s9": "Rent (3)"}
    assert (got["s1"].frequency, got["s1"].interval, got["s1"].days, got["s1"].category) == ("monthly", 1, [-1], "c")
    assert got["s1"].amount == -1234
    assert (got["s2"].frequency, got["s2"].interval, got["s2"].days, got["s2"].start) == (None, None, [], dt.date(2024, 6, 30))
    assert got["s3"].category is None
    assert (got["s8"].payee, got["s8"].days, got["s8"].category) == ("t", [16, -1], None)
    assert (got["s9"].frequency, got["s9"].interval, got["s9"].days, got["s9"].split_amounts) == ("weekly", 4, [], [-234, -1000])
    rule = X.schedule_rules(schedules).where("id = 'rule-s9'").first()
    assert [(a.op, a.field, json.loads(a.value)) for a in rule.actions] == [
        ("link-schedule", None, "s9"), ("set", "notes", "Rent"), ("set-split-amount", None, -234), ("set", "notes", 'a "b"'),
        ("set", "category", "c"), ("set-split-amount", None, -1000)]
