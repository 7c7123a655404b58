"""Statement import jobs: profile, read, bind, normalise, report and load."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import fx
from ledgerspark.operators import ingest as ig
from ledgerspark.operators import privacy as pv
from ledgerspark.operators.ledger import conform_ledger
from ledgerspark.session import ensure_utc, new_run_dir
from ledgerspark.sources import statements as st
from ledgerspark.sources.statement_pages import parse_statement_pages
from ledgerspark.sources.tables import read_table


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return st.decode_statement_files(read_table(spark, folder, "statement_files"))


def _rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("row_no") > 0).select("path", "user_id", "row_no", "format", "header", "cells")


def profile_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Format, encoding, header line and delimiter of every uploaded file."""
    return st.profile_statement_files(_decoded(spark, folder))


def read_csv_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Header and cells of every data row of delimited files."""
    return st.read_csv_statements(_decoded(spark, folder))


def read_workbook_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Header and cells of every data row of workbook files."""
    return st.read_workbook_statements(_decoded(spark, folder))


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header cell bound to each canonical column, per file."""
    return ig.map_columns(_rows(_decoded(spark, folder)))


def _bound(spark: SparkSession, folder: str) -> DataFrame:
    return ig.bind_cells(_rows(_decoded(spark, folder)))


def infer_amount_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Major or minor units of plain integers, per file with an amount column."""
    return ig.infer_amount_unit(_bound(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amount cells as signed minor units."""
    bound = _bound(spark, folder)
    return ig.normalize_amounts(bound, ig.infer_amount_unit(bound))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date cells as UTC instants."""
    return ig.normalize_dates(_bound(spark, folder))


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Currency codes with default, trimmed merchant and description."""
    return ig.normalize_fields(_bound(spark, folder))


def assign_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bank id or generated id of every data row."""
    return ig.assign_transaction_ids(_bound(spark, folder))


def import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status and counts of every uploaded file, from one staged import run."""
    out = new_run_dir(spark, "import")
    import_files(spark, read_table(spark, folder, "statement_files"), out)
    return spark.read.parquet(f"{out}/report")


def import_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load every uploaded CSV and workbook statement into ledger rows.

    Files are decoded once and the decoded and typed rows written to the run
    folder, so the report, the ledger rows and the quarantine all read the same
    snapshot and nothing is parsed twice.
    Rejected files are copied to ``quarantine`` with their report row; the job
    never fails on a bad file.
    """
    files = read_table(spark, folder, "statement_files")
    return import_files(spark, files, new_run_dir(spark, "import"))


def import_files(
    spark: SparkSession, files: DataFrame, out: str, amount_mode: str = "auto", default_currency: str = "RUB"
) -> DataFrame:
    """Import a table of statement files into ``out`` (ledger, report, quarantine) and return the ledger.

    ``amount_mode`` says whether plain integers are 'major' or 'minor' units, or 'auto' to infer it per file;
    ``default_currency`` stands in for missing and invalid currency cells.
    """
    ensure_utc(spark)
    st.decode_statement_files(files).write.mode("overwrite").parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    bound = ig.bind_cells(_rows(decoded))
    units = ig.infer_amount_unit(bound, amount_mode)
    units.write.mode("overwrite").parquet(f"{out}/units")
    units = spark.read.parquet(f"{out}/units")
    ig.typed_rows(bound, units, default_currency).write.mode("overwrite").parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    report = ig.import_report(decoded.where(F.col("row_no") == 0), files, typed, units)
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    rejected = report.where(F.col("status") != "ok").select("path", "status")
    files.join(rejected, "path", "inner").write.mode("overwrite").parquet(f"{out}/quarantine")
    ig.imported_rows(typed, report).write.mode("overwrite").parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def compare_import_settings(spark: SparkSession, folder: str) -> DataFrame:
    """What every uploaded statement amounts to under each amount mode, in the user's default currency."""
    out = new_run_dir(spark, "import_settings")
    _rows(_decoded(spark, folder)).write.parquet(f"{out}/rows")
    bound = ig.bind_cells(spark.read.parquet(f"{out}/rows"))
    bases = fx.preferred_bases(read_table(spark, folder, "users"))
    return ig.compare_import_settings(bound, ig.infer_amount_unit(bound), bases)


def import_to_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the original statement files that the stored ledger lacks or holds with other values."""
    out = new_run_dir(spark, "reconciliation")
    import_files(spark, read_table(spark, folder, "statement_archive"), out)
    typed, report = spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/report")
    imported = ig.imported_rows(typed, report, carry=("_id_given",))
    return ig.differences_from_ledger(imported, conform_ledger(read_table(spark, folder, "transactions")))


def import_and_store_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Import every upload and store the rows sealed, for consenting users only; counts per user.

    The run folder gets the import report, the rejected files of consenting
    users and the sealed rows. Decoded rows are kept in Spark's own cache while
    the job runs, never in a table, so nothing is stored in clear text and
    nothing of users without consent.
    """
    ensure_utc(spark)
    out = new_run_dir(spark, "stored_statements")
    files, users = read_table(spark, folder, "statement_files"), read_table(spark, folder, "users")
    consent = pv.upsert_consent(users, read_table(spark, folder, "account_events"))
    decoded = st.decode_statement_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    bound = ig.bind_cells(_rows(decoded))
    units = ig.infer_amount_unit(bound)
    typed = ig.typed_rows(bound, units)
    ig.import_report(decoded.where(F.col("row_no") == 0), files, typed, units).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    rejected = report.where(F.col("status") != "ok").select("path", "status")
    pv.consent_gate(files.join(rejected, "path"), consent).write.parquet(f"{out}/quarantine")
    stored = pv.consent_gate(ig.imported_rows(typed, report), consent)
    pv.encrypt_ledger(stored, users, columns=ig.LEDGER_IMPORT_COLUMNS).write.parquet(f"{out}/ledger")
    decoded.unpersist()
    return ig.stored_counts(report, consent)


def import_pdf_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows parsed from the page text of PDF statements."""
    ensure_utc(spark)
    return parse_statement_pages(read_table(spark, folder, "statement_pages"))
