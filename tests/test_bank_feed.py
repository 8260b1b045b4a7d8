"""Bank-feed normalization on a hand-built payload."""

from __future__ import annotations

import json
import os
import tempfile

from tallyspark.sources.bank_feed import normalize_feed, read_feeds


def test_feed_rules(spark):
    # A made-up payload: dates fall back to the value date, undated rows are
    # dropped, the payee follows the sign, account numbers are masked.
    payload = {
        "budget_id": "b", "account": "acc",
        "transactions": {
            "booked": [
                {"transactionId": "t1", "bookingDate": "2024-03-05", "transactionAmount": {"amount": "-12.50", "currency": "EUR"},
                 "creditorName": "CORNER CAFE", "debtorName": "ME"},
                {"transactionId": "t2", "valueDate": "2024-03-06", "transactionAmount": {"amount": "100.00", "currency": "EUR"},
                 "debtorName": "acme gmbh"},
                {"transactionId": "t3", "transactionAmount": {"amount": "1.00", "currency": "EUR"}, "debtorName": "nobody"},
                {"transactionId": "t4", "bookingDate": "2024-03-07", "transactionAmount": {"amount": "-5.00", "currency": "EUR"},
                 "remittanceInformationUnstructured": "Transfer DE89370400440532013000  rent"},
            ],
            "pending": [{"transactionId": "p1", "bookingDate": "2024-03-08", "transactionAmount": {"amount": "-1.00", "currency": "EUR"}}],
        },
    }
    folder = tempfile.mkdtemp(prefix="feeds-")
    with open(os.path.join(folder, "feed.json"), "w") as fh:
        fh.write(json.dumps(payload))
    rows = {r["imported_id"]: r for r in normalize_feed(read_feeds(spark, folder)).collect()}
    assert set(rows) == {"t1", "t2", "t4"}
    assert str(rows["t2"]["date"]) == "2024-03-06"
    assert rows["t1"]["payee_name"] == "Corner Cafe"
    assert rows["t2"]["payee_name"] == "Acme Gmbh"
    assert rows["t4"]["payee_name"] == "Transfer De89 Xxx 3000"
    with_pending = {r["imported_id"] for r in normalize_feed(read_feeds(spark, folder), include_pending=True).collect()}
    assert "p1" in with_pending
