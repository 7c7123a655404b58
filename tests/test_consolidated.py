"""Analyses in a user's base currency, against an earlier year, and of imports against the stored ledger.

All ledgers here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.operators import anomalies as an
from ledgerspark.operators import ingest as ig
from ledgerspark.operators.ledger import conform_ledger
from tests.helpers import ledger_rows, rows_of


def test_baseline_of_another_year(spark):
    ledger = conform_ledger(ledger_rows(spark, [
        dict(amount=-100, merchant="Kiosk", date="2024-03-01"), dict(amount=-100, merchant="Kiosk", date="2024-04-01"),
        dict(amount=-900, merchant="Kiosk", date="2025-03-01"), dict(amount=-50, merchant="Bakery", date="2025-05-01"),
        dict(amount=-999, merchant="Kiosk", date="2025-06-01", currency="USD"),
    ]))
    year = F.year("date")
    flagged = an.detect_anomalies(ledger.where(year == 2025), baseline_ledger=ledger.where(year == 2024))
    assert rows_of(flagged, "amount", "anomaly_reasons") == [(-999, ""), (-900, "high_amount>300"), (-50, "rare_merchant")]


def test_imports_missing_from_or_unlike_the_ledger(spark):
    stored = conform_ledger(ledger_rows(spark, [
        dict(amount=-100, row_seq=1, transaction_id="b1", merchant="Kiosk"),
        dict(amount=-100, row_seq=1, transaction_id="b1", merchant="Kiosk"),
        dict(amount=-200, row_seq=2, transaction_id="b2"), dict(amount=-300, row_seq=3, transaction_id="old:1"),
    ]))
    imported = spark.createDataFrame([
        ("u1", "x/a.csv", "a.csv", 1, None, -100, "RUB", "Kiosk", "", "b1", True),
        ("u1", "x/a.csv", "a.csv", 2, None, -250, "RUB", "", "", "b9", True),
        ("u1", "x/a.csv", "a.csv", 3, None, -300, "RUB", "", "", "a.csv:1", False),
        ("u1", "x/a.csv", "a.csv", 4, None, -400, "RUB", "", "", "b4", True),
    ], "user_id string, path string, raw_source string, row_seq bigint, date timestamp, amount bigint, currency string, "
       "merchant string, description string, transaction_id string, _id_given boolean")
    found = ig.differences_from_ledger(imported, stored)
    assert rows_of(found, "row_seq", "status", "differing_fields", "ledger_amount") == [
        (2, "different", ["amount", "transaction_id"], -200), (4, "missing", [], None)
    ]


def test_stored_counts_need_consent(spark):
    report = spark.createDataFrame(
        [("u1", "ok", 3), ("u1", "empty", 0), ("u2", "ok", 2), ("u3", "unparsable", 0)], "user_id string, status string, rows_kept bigint"
    )
    consent = spark.createDataFrame([("u1", True), ("u2", False)], "user_id string, consent_pii_storage boolean")
    assert rows_of(ig.stored_counts(report, consent)) == [("u1", 2, 1, 3, True, 3), ("u2", 1, 0, 2, False, 0), ("u3", 1, 1, 0, False, 0)]
