"""CSV export round trip, report slugs, and streams that must end equal to the batch jobs."""

from __future__ import annotations

import csv
import io
import tempfile
from datetime import datetime, timezone

import pytest
from helpers import ledger_rows, rows_of, ts
from pyspark.sql import functions as F

from ledgerspark.operators import anomalies as an
from ledgerspark.operators import ledger as lg
from ledgerspark.operators import reports as rp
from ledgerspark.plans import report_jobs
from ledgerspark.session import new_run_dir
from ledgerspark.sources.file_sink import read_files, write_chunks


def test_slug(spark):
    df = spark.createDataFrame([("u1", "RUB"), ("U-2", "")], "user_id string, currency string")
    got = [r.f for r in df.select(rp.file_name(F.lit("monthly_expenses")).alias("f")).collect()]
    assert got == ["отчёт_u1_rub__monthly_expenses.csv", "отчёт_u_2__monthly_expenses.csv"]


def _listing(spark, rows):
    return spark.createDataFrame(rows, "user_id string, currency string, table_name string, row_count bigint")


def test_csv_round_trip(spark):
    rows = [("u1", "RUB", 'Кафе "Ёлка", центр', ts("2026-01-02 03:04:05"), 12.5, None),
            ("u1", "RUB", "  padded  ", ts("2026-01-03 00:00:00"), 1.0, "x\ny")]
    table = spark.createDataFrame(rows, "user_id string, currency string, name string, at timestamp, v double, note string")
    # Two users whose names give one slug; the second has no rows.
    listing = _listing(spark, [("u1", "RUB", "t", 2), ("U-1", "RUB", "t", 0), ("u 1", "RUB", "t", 0)])
    manifest, warnings = rp.export_manifest(listing, {"t": table, " ": table}, ts("2026-02-01"), ["csv", "pdf"])
    assert warnings == ["unknown export format: pdf", "blank table name"]
    assert {(r.row_count, r.column_count, r.generated_at) for r in manifest.collect()} == {(n, 6, datetime(2026, 2, 1)) for n in (0, 2)}
    root = new_run_dir(spark, "test_export")
    write_chunks(rp.csv_chunks(manifest, {"t": table}), root)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).collect()]
    assert len(files) == 3 and all(f.startswith(b"\xef\xbb\xbfuser_id,currency,name,at,v,note\n") for f in files)
    parsed = list(csv.DictReader(io.StringIO(max(files, key=len)[3:].decode("utf-8"), newline="")))
    got = sorted((r["name"], r["at"], float(r["v"]), r["note"]) for r in parsed)
    assert got == [('  padded  ', "2026-01-03T00:00:00Z", 1.0, "x\ny"), ('Кафе "Ёлка", центр', "2026-01-02T03:04:05Z", 12.5, "")]


def test_export_without_a_valid_table_is_an_error(spark):
    listing = _listing(spark, [("u1", "RUB", "t", 2)])
    for tables, formats in (({" ": listing}, ["csv"]), ({"t": listing}, ["xlsx"]), ({}, ["csv"])):
        with pytest.raises(ValueError, match="no table can be exported"):
            rp.export_manifest(listing, tables, ts("2026-02-01"), formats)


def test_exported_files_hold_the_listed_rows(spark, odd):
    """Every file of the manifest exists once and has as many records as listed."""
    out = new_run_dir(spark, "test_export")
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    manifest = report_jobs.write_export(spark, odd, out).collect()
    assert len({r.generated_at for r in manifest}) == 1 and manifest[0].generated_at >= before
    found = {}
    for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{out}/files").collect():
        records = list(csv.DictReader(io.StringIO(bytes(r.content)[3:].decode(), newline="")))
        found.setdefault(r.path.rpartition("/")[2], []).append(len(records))
    listed = {}
    for r in manifest:
        listed.setdefault(r.file_name, []).append(r.row_count)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in listed.items()}


def test_exported_files_are_read_in_tasks(spark, small):
    """A scope's files lie in one folder, and they are read again without a listing of them all."""
    out = new_run_dir(spark, "test_export")
    manifest = report_jobs.write_export(spark, small, out)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{out}/files").select("path", "content")
    want = {"/".join(r.path.split("/")[-2:]): bytes(r.content) for r in listed.collect()}
    assert {r.file_name: bytes(r.content) for r in read_files(spark, f"{out}/files").collect()} == want
    folders = {r.path.rpartition("/")[0] for r in listed.select("path").collect()}
    assert len(folders) == manifest.select("user_id", "currency").distinct().count()


def test_account_reports(spark, tmp_path):
    """Accounts have their own spending and budgets, in both views."""
    rows = [dict(amount=a, currency=c, account=k, category="food", date="2026-01-05", merchant="m")
            for a, c, k in [(-500, "RUB", "card"), (-700, "RUB", "card"), (-10, "USD", "card"), (-900, "RUB", "cash"), (-1, "RUB", ""), (50, "RUB", "card")]]
    tables = {
        "transactions": ledger_rows(spark, rows),
        "budgets": spark.createDataFrame(
            [(1, "u1", "RUB", "card", "food", "10", ts("2026-01-01")), (2, "u1", None, "card", "food", "0.50", ts("2026-01-01")),
             (3, "u1", None, None, "food", "99", ts("2026-01-01"))],
            "budget_id bigint, user_id string, currency string, account string, category string, amount_text string, updated_at timestamp"),
        "fx_quotes": spark.createDataFrame([(1, "RUB", "USD", "90")], "position bigint, base_currency string, currency string, rate string"),
        "users": spark.createDataFrame([("u1", None)], "user_id string, base_currency string"),
        "feedback_events": spark.createDataFrame(
            [], "event_id bigint, received_at timestamp, user_id string, transaction_id string, verdict string, reasons array<string>, comment string, context string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = rows_of(report_jobs.account_reports(spark, str(tmp_path)), "view", "account", "currency", "expense_minor", "budget_minor", "is_over_budget")
    assert got == [
        ("base", "card", "RUB", 2100, 1000, True),
        ("base", "cash", "RUB", 900, 0, False),
        ("source", "card", "RUB", 1200, 1000, True),
        ("source", "card", "USD", 10, 50, False),
        ("source", "cash", "RUB", 900, 0, False),
    ]


def test_report_snapshot_holds_only_what_reports_read(spark, small, tmp_path):
    report_jobs.build_report(spark, small, str(tmp_path))
    assert set(spark.read.parquet(f"{tmp_path}/ledger").columns) == {*an.JUDGED_COLUMNS, "category"}


def _land(df, folder, parts):
    chunks = df.withColumn("_c", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        chunks.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


BUDGETS = "user_id string, currency_key string, account_key string, category string, budget_minor bigint"
VERDICTS = "user_id string, transaction_id string, verdict string"


def test_report_shuffles_the_ledger_once(spark, tmp_path, capsys):
    """Rows of ordinary scopes stay where they are for every table but those joined with budgets or verdicts."""
    rows = [dict(amount=-100, date=f"2026-0{n}-01", merchant="Gym", user_id=u) for n in (1, 2, 3) for u in ("u1", "u2")]
    ledger = lg.conform_ledger(ledger_rows(spark, rows))
    budgets, verdicts = spark.createDataFrame([], BUDGETS), spark.createDataFrame([], VERDICTS)
    with report_jobs._tables(spark, ledger, budgets, verdicts, str(tmp_path)) as tables:
        assert tables["monthly_expenses"].count() == 6 and tables["recurring_expenses"].count() == 2
        for name in ("expenses_by_category", "monthly_expenses", "top_merchants", "recurring_expenses", "flagged_transactions"):
            capsys.readouterr()
            tables[name].explain()
            plan = capsys.readouterr().out.split("InMemoryRelation")[0]
            assert "InMemoryTableScan" in plan and "Exchange" not in plan, name


def test_advice_reads_payments_and_growth_once_found(spark, tmp_path):
    """The payments are made up for the test; u2 has no advice, and the user of one payment is unknown."""
    rows = [dict(amount=-5_000 * n, date=f"2026-0{n}-15", category="food", merchant=f"m{n}") for n in (1, 2, 3)]
    rows += [dict(amount=-700, date=f"2026-0{n}-01", merchant="Gym") for n in (1, 2, 3)]
    rows += [dict(amount=-100, user_id="u2"), dict(amount=-100, date="2026-01-01", user_id=None)]
    ledger = lg.conform_ledger(ledger_rows(spark, rows))
    budgets, verdicts = spark.createDataFrame([], BUDGETS), spark.createDataFrame([], VERDICTS)
    with report_jobs._tables(spark, ledger, budgets, verdicts, str(tmp_path)) as tables:
        advice = tables["financial_insights"]
        assert rows_of(advice, "user_id", "position", "code", "potential_save_minor") == [
            ("u1", 1, "subscription_detected", 700), ("u1", 2, "category_growth", 5_000), ("u1", 3, "savings_recommendation", 5_700),
        ]
        leaves = advice._jdf.queryExecution().optimizedPlan().collectLeaves()
        kept = [leaf.output().mkString() for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName().startswith("InMemoryRelation")]
        assert kept and not [columns for columns in kept if "transaction_id" in columns]


def test_tables_of_large_scopes_read_only_their_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(an, "LARGE_SCOPE", 2)
    rows = [dict(amount=-100, date=f"2026-0{n}-01", user_id=u) for u, most in (("u1", 4), ("u2", 2), (None, 1)) for n in range(1, most + 1)]
    lg.conform_ledger(ledger_rows(spark, rows)).write.parquet(f"{tmp_path}/ledger")
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    budgets, verdicts = spark.createDataFrame([], BUDGETS), spark.createDataFrame([], VERDICTS)
    with report_jobs._tables(spark, ledger, budgets, verdicts, f"{tmp_path}/out") as tables:
        assert rows_of(tables["anomaly_summary"].where("user_id is not null"), "user_id", "total_rows") == [("u1", 4), ("u2", 2)]
        for name, df in tables.items():
            assert not [file for file in df.inputFiles() if f"{tmp_path}/ledger/" in file], name
    assert spark.read.parquet(f"{tmp_path}/out/shared/ledger").count() == 5
