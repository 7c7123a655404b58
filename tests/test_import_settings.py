"""Import settings: amount mode and default currency."""

from __future__ import annotations

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from ledgerspark.plans.ingest_jobs import compare_import_settings, import_files
from ledgerspark.session import new_run_dir


def _files(spark, texts):
    rows = [(f"in/{i}.csv", "u1", len(t), t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, user_id string, length bigint, content binary")


def test_settings_reach_the_ledger(spark):
    # Made-up statements: whole hundreds, odd integers, and amounts with a decimal mark.
    files = _files(spark, ["date,amount,currency\n2024-01-05,-500,\n", "date,amount\n2024-01-05,-2357\n", "date,amount\n2024-01-05,1.5\n"])
    found = {
        mode: [(r.amount, r.currency) for r in import_files(spark, files, new_run_dir(spark, "t"), mode, "EUR").orderBy("path").collect()]
        for mode in ("auto", "major", "minor")
    }
    assert found["major"] == [(-50000, "EUR"), (-235700, "EUR"), (150, "EUR")]
    assert found["minor"] == [(-500, "EUR"), (-2357, "EUR"), (150, "EUR")]
    assert found["auto"] == [(-50000, "EUR"), (-2357, "EUR"), (150, "EUR")]


@pytest.mark.parametrize("table", ["small", "odd"])
def test_comparison_equals_an_import_per_setting(spark, request, table):
    folder = request.getfixturevalue(table)
    files = spark.read.parquet(f"{folder}/statement_files.parquet")
    code = F.upper(F.trim("base_currency"))
    bases = spark.read.parquet(f"{folder}/users.parquet").select("user_id", F.when(code != "", code).alias("base"))
    expected = []
    for mode in ("auto", "major", "minor"):
        # An impossible default marks the rows whose currency the user's own stands in for.
        rows = import_files(spark, files, new_run_dir(spark, "t"), mode, "?").join(bases, "user_id", "left")
        currency = F.when(F.col("currency") == "?", F.coalesce("base", F.lit("RUB"))).otherwise(F.col("currency"))
        totals = rows.groupBy("path", "user_id", F.lit(mode).alias("mode"), currency.alias("currency")).agg(
            F.count("*").alias("n"),
            F.coalesce(-F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).alias("expense"),
            F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).alias("income"),
        )
        expected += rows_of(totals)
    found = compare_import_settings(spark, folder)
    assert rows_of(found, "path", "user_id", "requested_mode", "currency", "row_count", "expense_minor", "income_minor") == sorted(expected)
    assert expected and found.where("requested_mode != 'auto' and requested_mode != interpreted_mode").count() == 0
