"""Per-scope report tables, their export as CSV files, and the export manifest.

A report is a set of named tables, each keyed by scope (user_id, currency).
All scopes are produced at once: every table is one lazy plan over the same
ledger snapshot, and counting rows per scope is a grouped aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators import anomalies as an
from ledgerspark.operators import budgets as bu
from ledgerspark.operators import feedback as fb
from ledgerspark.operators import insights as ins
from ledgerspark.operators import recurring as rc
from ledgerspark.operators import spending as sp

SCOPE = ["user_id", "currency"]
FULL_TABLES = [
    "expenses_by_category", "budget_usage", "period_comparison", "monthly_expenses", "top_merchants",
    "recurring_expenses", "financial_insights", "anomaly_summary", "flagged_transactions",
]
FEEDBACK_TABLE = "flagged_feedback_summary"
EXPORT_FORMATS = ("csv",)
_CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_tables(
    ledger: DataFrame,
    parsed_budgets: DataFrame,
    feedback_records: DataFrame,
    anomalies: DataFrame | None = None,
    recurring: DataFrame | None = None,
    totals: DataFrame | None = None,
    by_scope: bool = False,
    growth: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every report table of every scope, as lazy plans over one ledger.

    ``anomalies``, ``recurring``, ``totals`` (of ``spending_totals``) and ``growth`` (of
    ``growth_insights``) may be passed in already computed (for example written once and
    read back), since several tables or steps share them. ``by_scope`` says that the ledger is partitioned by scope;
    totals then come from it directly, which takes no shuffle.
    """
    if by_scope:
        monthly, merchants = ledger, sp.merchant_expenses(ledger)
    else:
        totals = sp.spending_totals(ledger) if totals is None else totals
        monthly, merchants = totals.where("by_month"), totals.where("not by_month")
    recurring = rc.recurring_expenses(ledger) if recurring is None else recurring
    subs = ins.subscription_insights(recurring)
    growth = ins.growth_insights(ins.category_growth(monthly)) if growth is None else growth
    summary = ins.savings_recommendation(subs, growth)
    anomalies = an.detect_anomalies(ledger) if anomalies is None else anomalies
    flagged = an.flagged_transactions(anomalies)
    return {
        "expenses_by_category": sp.expenses_by_category(monthly),
        "budget_usage": bu.budget_usage(monthly, parsed_budgets),
        "period_comparison": sp.period_comparison(monthly, months=3),
        "monthly_expenses": sp.monthly_expenses(monthly),
        "top_merchants": sp.largest_merchants(merchants, limit=10),
        "recurring_expenses": recurring,
        "financial_insights": ins.financial_insights(subs, growth, summary),
        "anomaly_summary": an.anomaly_summary(anomalies, an.user_baseline(ledger)),
        "flagged_transactions": flagged,
        FEEDBACK_TABLE: fb.flagged_feedback_summary(flagged, feedback_records),
    }


def report_listing(scopes: DataFrame, flagged_scopes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (scope, table) in the report with the table's row count for the scope (0 allowed).

    Every scope gets the nine full-mode tables; the feedback summary only
    where the scope has a flagged row.
    """
    counts = None
    for name, df in tables.items():
        c = df.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    names = F.array(*[F.lit(n) for n in FULL_TABLES])
    grid = scopes.select(*SCOPE, F.explode(names).alias("table_name")).unionByName(
        flagged_scopes.select(*SCOPE, F.lit(FEEDBACK_TABLE).alias("table_name"))
    )
    j = grid.join(counts, SCOPE + ["table_name"], "left")
    return j.select(*SCOPE, "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def report_slug(name: Column) -> Column:
    """File-name slug: lower-case, runs outside a-z 0-9 а-я ё as '_', trimmed of '_', else 'report'."""
    s = F.regexp_replace(F.lower(name), "[^a-z0-9а-яё]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s == "", F.lit("report")).otherwise(s)


def report_name(user_id: Column, currency: Column) -> Column:
    """Human report name per scope."""
    return F.concat(F.lit("Отчёт "), user_id, F.lit(" "), currency)


def file_name(table_name: Column) -> Column:
    """'<slug>__<table>.csv' for a scope's table."""
    return F.concat(report_slug(report_name(F.col("user_id"), F.col("currency"))), F.lit("__"), table_name, F.lit(".csv"))


def export_manifest(
    listing: DataFrame, tables: dict[str, DataFrame], generated_at: datetime, formats: list[str] = ("csv",)
) -> tuple[DataFrame, list[str]]:
    """Manifest rows for the exported files, and warnings for unknown formats and blank names.

    It is an error if no table or no format is left to export.
    """
    warnings = [f"unknown export format: {f}" for f in formats if f not in EXPORT_FORMATS]
    valid = {n: t for n, t in tables.items() if n and n.strip()}
    warnings += ["blank table name" for n in tables if not (n and n.strip())]
    if not valid or not any(f in EXPORT_FORMATS for f in formats):
        raise ValueError("; ".join([*warnings, "no table can be exported"]))
    widths = F.create_map(*[x for n, t in valid.items() for x in (F.lit(n), F.lit(len(t.columns)))])
    manifest = listing.where(F.col("table_name").isin(list(valid))).select(
        *SCOPE, "table_name",
        file_name(F.col("table_name")).alias("file_name"),
        "row_count",
        widths[F.col("table_name")].cast("int").alias("column_count"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )
    return manifest, warnings


def _flat_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def scope_folder() -> Column:
    """A folder of its own for each scope's files, since the names of two scopes may give the same slug."""
    return F.lower(F.hex(F.xxhash64(*SCOPE)))


def csv_chunks(manifest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The exported files, line by line, as ``file_name`` (with the scope's folder) and ``content``.

    A file starts with the byte order mark and the header, also if its table has no rows. All lines of a file
    follow one another in one partition; Spark sorts them on disk if need be, so no file is held in memory.
    A scope's files are in one partition, so that its folder is made once.
    """
    flat = {name: _flat_for_csv(df) for name, df in tables.items()}
    headers = F.create_map(*[F.lit(x) for name, df in flat.items() for x in (name, "\ufeff" + ",".join(df.columns))])
    lines = manifest.select(*SCOPE, "table_name", F.lit(0).alias("part"), headers[F.col("table_name")].alias("line"))
    for name, df in flat.items():
        line = F.to_csv(F.struct(*[F.col(c) for c in df.columns]), _CSV_OPTIONS)
        lines = lines.union(df.select(*SCOPE, F.lit(name), F.lit(1), line))
    path = F.concat("folder", F.lit("/"), file_name(F.col("table_name")))
    lines = lines.withColumn("folder", scope_folder()).repartition("folder").select(path.alias("file_name"), "part", "line")
    content = F.encode(F.concat("line", F.lit("\n")), "UTF-8")
    return lines.sortWithinPartitions("file_name", "part", "line").select("file_name", content.alias("content"))
