"""Anomaly rules on hand-built rows, and the bucketed previous-row lookup against a plain lag."""

from __future__ import annotations

import random
from decimal import Decimal

from helpers import ledger_rows, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.sequence import DAY_US, with_previous
from ledgerspark.operators import anomalies as an
from ledgerspark.operators import ledger as lg
from ledgerspark.sources.tables import read_table

# Made up for the tests.
ROWS = [
    dict(date="2025-07-04 09:00", amount=-2000, merchant="Corner Cafe", country="PT"),
    dict(date="2025-07-04 18:00", amount=-3000, merchant="Corner Cafe", country="PT"),
    dict(date="2025-07-05 07:00", amount=-40000, merchant="Boat Hire", country="ES"),
    dict(date="2025-07-07 07:00", amount=250000, merchant="Pottery Works", country="PT"),
]


def _flags(df):
    return {r.transaction_id: (r.anomaly_score, r.anomaly_reasons) for r in df.collect()}


def test_baseline(spark):
    ledger = lg.conform_ledger(ledger_rows(spark, ROWS))
    b = an.user_baseline(ledger).collect()[0]
    assert (b.expense_transactions, b.avg_expense_minor, b.high_amount_threshold_minor) == (3, 15000, 45000)


def test_all_three_flags_with_tight_thresholds(spark):
    ledger = lg.conform_ledger(ledger_rows(spark, ROWS))
    t = an.AnomalyThresholds(Decimal("2"), Decimal("0.10"), 1, 24)
    assert _flags(an.detect_anomalies(ledger, t)) == {
        "t1": (0, ""), "t2": (0, ""), "t3": (3, "high_amount>30000;rare_merchant;country_switch"), "t4": (0, ""),
    }


def test_default_thresholds_and_exact_48_hours(spark):
    ledger = lg.conform_ledger(ledger_rows(spark, ROWS))
    got = _flags(an.detect_anomalies(ledger))
    assert got["t3"] == (2, "rare_merchant;country_switch")
    assert got["t4"] == (1, "country_switch")


def test_switch_ignores_rows_without_country_and_respects_the_window(spark):
    rows = [
        dict(date="2026-01-01 00:00", amount=-1, country="RU"),
        dict(date="2026-01-01 01:00", amount=-1, country=" "),
        dict(date="2026-01-02 00:00", amount=-1, country="US"),
        dict(date="2026-01-04 00:00:01", amount=-1, country="RU"),
    ]
    flagged = an.flag_country_switch(lg.conform_ledger(ledger_rows(spark, rows)))
    assert rows_of(flagged, "transaction_id", "previous_country") == [("t3", "RU")]


def test_share_of_exactly_five_percent_is_rare(spark):
    rows = [dict(date="2026-01-01", amount=-500, merchant="A")] + [
        dict(date="2026-01-02", amount=-1900, merchant="B") for _ in range(5)
    ]
    prof = {r.merchant_display: r.is_rare for r in an.merchant_profile(lg.conform_ledger(ledger_rows(spark, rows))).collect()}
    assert prof == {"A": True, "B": False}


def test_bucketed_previous_equals_plain_lag(spark):
    rnd = random.Random(7)
    data = []
    for i in range(600):
        data.append((f"k{rnd.randrange(3)}", rnd.randrange(0, 40 * DAY_US), i, rnd.choice(["RU", "US", "KZ"])))
    df = spark.createDataFrame(data, "k string, t bigint, seq bigint, c string").withColumn(
        "ts", F.timestamp_micros("t")
    )
    got = with_previous(df, ["k"], ["ts", "seq"], ["c", "seq"], "ts", bucket_us=3 * DAY_US)
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("k", "seq", F.lag("c").over(w).alias("prev_c"), F.lag("seq").over(w).alias("prev_seq"))
    assert rows_of(got, "k", "seq", "prev_c", "prev_seq") == rows_of(want, "k", "seq", "prev_c", "prev_seq")


def test_country_switch_matches_brute_force(spark, odd):
    ledger = lg.conform_ledger(read_table(spark, odd, "transactions"))
    rows = [r for r in ledger.collect() if r.date is not None and r.country != ""]
    chains: dict = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.currency, r.date, r.raw_source, r.row_seq)):
        chains.setdefault((r.user_id, r.currency), []).append(r)
    want = []
    for chain in chains.values():
        for prev, cur in zip(chain, chain[1:]):
            if prev.country != cur.country and (cur.date - prev.date).total_seconds() <= 48 * 3600:
                want.append((cur.user_id, cur.raw_source, cur.row_seq, prev.country))
    got = rows_of(an.flag_country_switch(ledger), "user_id", "raw_source", "row_seq", "previous_country")
    assert got == sorted(want)


def test_large_scopes_are_judged_alike(spark, odd, monkeypatch):
    ledger = lg.conform_ledger(read_table(spark, odd, "transactions"))
    found = []
    for limit in (0, 5, 10_000):
        monkeypatch.setattr(an, "LARGE_SCOPE", limit)
        found.append(sorted(map(str, an.detect_anomalies(ledger).collect())))
    assert found[0] == found[1] == found[2]


def test_rows_of_ordinary_scopes_are_shuffled_once(spark, capsys):
    an.detect_anomalies(lg.conform_ledger(ledger_rows(spark, ROWS))).explain()
    in_place = capsys.readouterr().out.split("LeftAnti")[0]
    assert in_place.count("Window [") >= 2 and in_place.count("Exchange hashpartitioning") == 1


def test_every_row_is_kept(spark, odd):
    ledger = lg.conform_ledger(read_table(spark, odd, "transactions"))
    assert an.detect_anomalies(ledger).count() == ledger.count()
