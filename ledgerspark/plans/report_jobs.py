"""Report jobs: the per-scope dashboard tables, their CSV export and localised text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.sequence import split_by_size
from ledgerspark.operators import anomalies as an
from ledgerspark.operators import budgets as bu
from ledgerspark.operators import feedback as fb
from ledgerspark.operators import fx
from ledgerspark.operators import insights as ins
from ledgerspark.operators import localize as lz
from ledgerspark.operators import recurring as rc
from ledgerspark.operators import reports as rp
from ledgerspark.operators import spending as sp
from ledgerspark.plans.insight_jobs import insights_of
from ledgerspark.plans.spending_jobs import conformed, ledger_in_base_currency
from ledgerspark.session import ensure_utc, new_run_dir, write_parquet_all
from ledgerspark.sources.file_sink import read_files, write_chunks
from ledgerspark.sources.tables import read_table

SCOPE = ["user_id", "currency"]
#: All that the report tables read of the ledger. Other texts would be shuffled and stored for nothing.
REPORTED_COLUMNS = [*an.JUDGED_COLUMNS, "category"]


def _settings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current budgets and verdicts."""
    budgets = bu.parse_budgets(read_table(spark, folder, "budgets"))
    return budgets, fb.upsert_feedback(read_table(spark, folder, "feedback_events"))


def _together(df: DataFrame) -> DataFrame:
    """All rows of a scope in one partition; Spark doesn't shuffle rows again that are partitioned so."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SCOPE)


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """The rows, found once and kept on the executors' disks within the context."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark plans without further shuffles only once the rows are there.
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def _by_scope(ledger: DataFrame) -> DataFrame:
    """The flagged rows of ordinary scopes, partitioned by scope."""
    rows = _together(ledger.select(*REPORTED_COLUMNS))
    return an.detect_anomalies(rows, carry=("category",), all_ordinary=True)


@contextmanager
def _tables(spark: SparkSession, ledger: DataFrame, budgets: DataFrame, feedback: DataFrame, out: str) -> Iterator[dict[str, DataFrame]]:
    """Report plans, each partitioned by scope, to be written within the context.

    The rows of ordinary scopes are shuffled by scope and flagged once, and their tables come from these rows. Tables
    of large scopes are made apart: their rows, flagged ledger, recurring payments and totals are written once.
    """
    usual, large = split_by_size(ledger, SCOPE, an.LARGE_SCOPE)
    # Their tables read these rows many times, which would otherwise be picked from the whole ledger each time.
    write_parquet_all({f"{out}/shared/ledger": large})
    large = spark.read.parquet(f"{out}/shared/ledger")
    with (
        _kept(_by_scope(usual)) as flagged,
        # Advice lists these rows and sums them up.
        _kept(rc.recurring_expenses(flagged, all_ordinary=True)) as recurring,
        _kept(ins.growth_insights(ins.category_growth(flagged))) as growth,
    ):
        tables = rp.report_tables(flagged, budgets, feedback, flagged, recurring, by_scope=True, growth=growth)
        tables = {name: _together(df) for name, df in tables.items()}
        if not large.isEmpty():
            write_parquet_all({
                f"{out}/shared/anomalies": an.detect_anomalies(large),
                f"{out}/shared/recurring": rc.recurring_expenses(large),
                f"{out}/shared/totals": sp.spending_totals(large),
            })
            shared = [spark.read.parquet(f"{out}/shared/{name}") for name in ("anomalies", "recurring", "totals")]
            more = rp.report_tables(large, budgets, feedback, *shared)
            tables = {name: df.unionByName(_together(more[name])) for name, df in tables.items()}
        yield tables


def build_report(
    spark: SparkSession, folder: str, out: str, ledger: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write every report table under ``out/tables`` and return (listing, written tables).

    The ledger (the conformed one unless given) is written once, with the columns that reports need, and every
    table reads this one snapshot.

    Tables are clustered by scope: each is hash-partitioned on (user_id,
    currency) and sorted, so one scope's rows sit together in one file.
    """
    ledger = conformed(spark, folder) if ledger is None else ledger
    write_parquet_all({f"{out}/ledger": ledger.select(*REPORTED_COLUMNS)})
    ledger = spark.read.parquet(f"{out}/ledger")
    with _tables(spark, ledger, *_settings(spark, folder), out) as tables:
        write_parquet_all({f"{out}/tables/{name}": df.sortWithinPartitions(*SCOPE) for name, df in tables.items()})
    written = {name: spark.read.parquet(f"{out}/tables/{name}") for name in tables}
    scopes = ledger.select(*SCOPE).distinct()
    flagged_scopes = written["flagged_transactions"].select(*SCOPE).distinct()
    listing = rp.report_listing(scopes, flagged_scopes, written)
    listing.write.parquet(f"{out}/listing")
    return spark.read.parquet(f"{out}/listing"), written


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every scope's full report, written per table, listed with row counts."""
    listing, _ = build_report(spark, folder, new_run_dir(spark, "report"))
    return listing


def consolidated_dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's full report in the user's base currency, written per table, listed with row counts."""
    ledger = ledger_in_base_currency(spark, folder)
    listing, _ = build_report(spark, folder, new_run_dir(spark, "consolidated_report"), ledger)
    return listing.withColumnRenamed("currency", "base_currency")


_ACCOUNT = "user_id string, account string"


def account_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and budgets of every bank account by itself, in source currencies and in the user's base currency.

    An account has the budgets that were set for it; those for all accounts don't apply. Rows without an
    account belong to no report. The other report tables of each account are written beside.
    """
    out = new_run_dir(spark, "account_reports")
    budgets, feedback = _settings(spark, folder)
    # User and account together take the place of the user, so that every table is made per account.
    holder = F.to_json(F.struct("user_id", "account"))
    budgets = budgets.where("account_key <> ''").withColumnRenamed("account_key", "account").withColumn("user_id", holder)
    budgets = budgets.drop("account").withColumn("account_key", F.lit(""))

    def by_account(df: DataFrame) -> DataFrame:
        held = F.from_json("user_id", _ACCOUNT)
        return df.withColumn("_held", held).select("_held.*", *[c for c in df.columns if c not in ("user_id", "account")])

    found = []
    for view, ledger in (("source", conformed(spark, folder)), ("base", ledger_in_base_currency(spark, folder))):
        ledger = ledger.where("account <> ''").withColumn("user_id", holder).select(*REPORTED_COLUMNS)
        write_parquet_all({f"{out}/{view}/ledger": ledger})
        ledger = spark.read.parquet(f"{out}/{view}/ledger")
        usage = _together(bu.spending_and_budgets(ledger, budgets).withColumn("view", F.lit(view)))
        with _tables(spark, ledger, budgets, feedback, f"{out}/{view}") as tables:
            tables = tables | {"budget_usage": usage}
            # Verdicts belong to users, not to accounts, so they are looked up for the flagged rows once these are written.
            del tables[rp.FEEDBACK_TABLE]
            write_parquet_all({f"{out}/{view}/tables/{name}": by_account(df) for name, df in tables.items()})
        flagged = spark.read.parquet(f"{out}/{view}/tables/flagged_transactions")
        verdicts = fb.flagged_feedback_summary(flagged, feedback, ["user_id", "account", "currency"])
        write_parquet_all({f"{out}/{view}/tables/{rp.FEEDBACK_TABLE}": verdicts})
        found.append(spark.read.parquet(f"{out}/{view}/tables/budget_usage"))
    return found[0].unionByName(found[1]).select(
        "user_id", "view", "account", "currency", "category", "expense_minor", "share_percent", "budget_minor",
        "usage_percent", "is_over_budget", "remaining_minor",
    )


def write_export(spark: SparkSession, folder: str, out: str, generated_at: datetime | None = None) -> DataFrame:
    """Write every scope's report tables as CSV files under ``out/files``; return the manifest.

    ``generated_at`` is noted in the manifest, by default the time of the run. Files appear all at once; if the
    job fails, there are none.
    """
    listing, tables = build_report(spark, folder, out)
    manifest, warnings = rp.export_manifest(listing, tables, generated_at or datetime.now(timezone.utc))
    write_chunks(rp.csv_chunks(manifest, tables), f"{out}/files")
    manifest.write.parquet(f"{out}/manifest")
    spark.createDataFrame([(w,) for w in warnings], "warning string").write.parquet(f"{out}/warnings")
    return spark.read.parquet(f"{out}/manifest")


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export every scope's report tables as CSV files; return the manifest."""
    return write_export(spark, folder, new_run_dir(spark, "export"))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The exported report files as they were written, with the scope that each belongs to."""
    out = new_run_dir(spark, "export_csv")
    manifest = write_export(spark, folder, out)
    files = read_files(spark, f"{out}/files")
    place = F.split("file_name", "/")
    files = files.select(place[0].alias("folder"), place[1].alias("file_name"), "content")
    named = manifest.select("user_id", "currency", "file_name", rp.scope_folder().alias("folder"))
    return named.join(files, ["folder", "file_name"]).select("user_id", "currency", "file_name", "content")


def localize_results(spark: SparkSession, folder: str) -> DataFrame:
    """Insight, anomaly and conversion-diagnostic rows as text in each user's language."""
    ensure_utc(spark)
    ledger = conformed(spark, folder)
    users = read_table(spark, folder, "users")
    languages = users.select("user_id", lz.user_language(F.col("language")).alias("language"))
    flagged = an.flagged_transactions(an.detect_anomalies(ledger))
    quotes = read_table(spark, folder, "fx_quotes")
    rates = fx.validate_rates(quotes)
    coverage = fx.conversion_coverage(fx.convert_currency(ledger, rates, "RUB"), rates, quotes)
    return (
        lz.localize_insights(insights_of(ledger), languages)
        .unionByName(lz.localize_flagged(flagged, languages))
        .unionByName(lz.localize_diagnostics(coverage, languages))
    )

