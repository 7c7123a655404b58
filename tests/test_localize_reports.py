"""Localised text, the dashboard listing, and the consolidated period comparison."""

from __future__ import annotations

import pytest
from helpers import rows_of
from pyspark.sql import functions as F
from ledgerspark.operators import localize as lz
from ledgerspark.operators import reports as rp
from ledgerspark.plans import report_jobs
from ledgerspark.sources.tables import read_table


def test_language_fallback_and_money(spark):
    users = spark.createDataFrame([("u1", " EN"), ("u2", "de"), ("u3", None)], "user_id string, language string")
    langs = users.select("user_id", lz.user_language(F.col("language")).alias("language"))
    assert rows_of(langs) == [("u1", "en"), ("u2", "ru"), ("u3", "ru")]
    insights = spark.createDataFrame(
        [("u1", "RUB", 1, "savings_recommendation", None, 123450), ("u2", "USD", 1, "category_growth", "taxi", 800)],
        "user_id string, currency string, position int, code string, subject string, potential_save_minor bigint",
    )
    got = {r.user_id: (r.language, r.title, r.message) for r in lz.localize_insights(insights, langs).collect()}
    assert got["u1"][0] == "en" and "1234.50 RUB" in got["u1"][2]
    assert got["u2"][0] == "ru" and "8.00 USD" in got["u2"][2] and "taxi" in got["u2"][2]
    unknown = spark.createDataFrame([("en", "no.such.key")], "l string, k string")
    assert unknown.select(lz.tr(F.col("l"), F.col("k")).alias("t")).first().t == "no.such.key"


def test_dashboard_listing_counts_each_table(spark, small):
    out = report_jobs.new_run_dir(spark, "test_report")
    listing, tables = report_jobs.build_report(spark, small, out)
    counted = {(r.user_id, r.currency, r.table_name): r.row_count for r in listing.collect()}
    for name, df in tables.items():
        for r in df.groupBy("user_id", "currency").count().collect():
            assert counted[(r.user_id, r.currency, name)] == r["count"]
    scopes = read_table(spark, small, "transactions").select("user_id").distinct().count()
    assert len({k[0] for k in counted}) == scopes
    assert all(name in rp.FULL_TABLES or name == rp.FEEDBACK_TABLE for _, _, name in counted)


def rows_of_any(df):
    """All rows in an order that nulls don't disturb."""
    return sorted(map(tuple, df.collect()), key=str)


def test_report_slug_of_empty_name(spark):
    df = spark.createDataFrame([("!!!",)], "n string")
    assert df.select(rp.report_slug(F.col("n")).alias("s")).first().s == "report"


def test_diagnostics_only_for_problems(spark):
    coverage = spark.createDataFrame(
        [("u1", "RUB", ["GBP"], []), ("u2", "RUB", [], [])],
        "user_id string, base_currency string, missing_currencies array<string>, invalid_currencies array<string>",
    )
    langs = spark.createDataFrame([("u1", "en")], "user_id string, language string")
    got = rows_of(lz.localize_diagnostics(coverage, langs), "user_id", "code", "message")
    assert got == [("u1", "missing_rates", "Rows in GBP were not converted to RUB: no rate is set")]
