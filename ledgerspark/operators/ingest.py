"""From decoded statement rows to typed ledger rows, with a per-file report.

Input is the output of ``sources.statements``: per file a profile row, and
per data row its header and cells as text. All steps here are native column
expressions, grouped per file where a file-level decision is needed (the unit
of plain integers, the generated id counter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import parsed_amount_minor, with_amount_parts, with_statement_date
from ledgerspark.functions.text import clean_text, utrim

# Header aliases per ledger column, in priority order (header keys are
# lower-cased with white space and - / . ( ) removed; underscores stay).
HEADER_ALIASES: dict[str, list[str]] = {
    "transaction_id": ["transaction_id", "id", "operation_id", "txid", "transactionid"],
    "date": ["date", "transaction_date", "operation_date", "booking_date", "posted_date", "дата", "датаоперации",
             "датаплатежа"],
    "amount": ["amount", "sum", "value", "сумма", "суммаоперации"],
    "currency": ["currency", "curr", "ccy", "валюта"],
    "merchant": ["merchant", "payee", "counterparty", "recipient", "магазин", "мерчант", "получатель",
                 "merchant_name"],
    "description": ["description", "details", "memo", "note", "назначение", "комментарий", "описание", "операция"],
}
# Optional columns carried through import.
EXTRA_ALIASES: dict[str, list[str]] = {
    "account": ["account", "счёт", "счет"],
    "country": ["country"],
}
MAPPED_TARGETS = list(HEADER_ALIASES)
OPTIONAL_TARGETS = ["currency", "description", "merchant", "transaction_id"]


def header_key(c: Column) -> Column:
    """Lower-cased header text without white space and - / . ( )."""
    return F.regexp_replace(F.lower(c), r"(?U)[\s\-/.()]", "")


def _alias_table(spark: SparkSession, include_extra: bool) -> DataFrame:
    rows = []
    groups = dict(HEADER_ALIASES)
    if include_extra:
        groups.update(EXTRA_ALIASES)
    for target, aliases in groups.items():
        for rank, alias in enumerate(aliases):
            rows.append((target, rank, alias))
    return spark.createDataFrame(rows, "target string, alias_rank int, alias string")


def map_columns(rows: DataFrame, include_extra: bool = False) -> DataFrame:
    """Per file and target: the header cell it binds to (first alias in priority order, rightmost cell).

    Works on the distinct headers (one per file), joined to the small, fixed
    alias table.
    """
    headers = rows.select("path", "header").dropDuplicates(["path"])
    cells = headers.select("path", F.posexplode("header").alias("source_index", "source_header")).withColumn(
        "key", header_key(F.col("source_header"))
    )
    aliases = _alias_table(rows.sparkSession, include_extra)
    hits = cells.join(F.broadcast(aliases), cells["key"] == aliases["alias"], "inner")
    best = hits.groupBy("path", "target").agg(
        F.max_by(F.struct("source_index", "source_header"), F.struct(-F.col("alias_rank"), F.col("source_index"))).alias("b")
    )
    return best.select(
        "path", "target",
        F.col("b.source_index").cast("int").alias("source_index"),
        F.col("b.source_header").alias("source_header"),
    )


def bind_cells(rows: DataFrame) -> DataFrame:
    """Data rows with one text column per bound target (null where unbound or missing)."""
    binding = map_columns(rows, include_extra=True)
    targets = MAPPED_TARGETS + list(EXTRA_ALIASES)
    wide = binding.groupBy("path").agg(
        *[F.max(F.when(F.col("target") == t, F.col("source_index"))).alias(f"_i_{t}") for t in targets]
    )
    j = rows.join(wide, "path", "left")
    bound = [
        F.when(F.col(f"_i_{t}").isNotNull(), F.try_element_at(F.col("cells"), F.col(f"_i_{t}") + 1)).alias(f"{t}_text")
        for t in targets
    ]
    flags = [F.col(f"_i_{t}").isNotNull().alias(f"has_{t}") for t in targets]
    extra = ["format"] if "format" in rows.columns else []
    return j.select("path", "user_id", "row_no", *extra, *bound, *flags)


def infer_amount_unit(bound: DataFrame, requested_mode: str = "auto") -> DataFrame:
    """Per file with an amount column: whether plain integers are major or minor units.

    'major' if any cell has decimals, or there are no plain integers, or fewer
    than 30% of them are not multiples of 100; else 'minor'. A requested
    'major' or 'minor' wins.
    """
    p = with_amount_parts(bound.where(F.col("has_amount")).select("path", "amount_text"), "amount_text", "p")
    plain = F.col("p.number").isNotNull() & ~F.col("p.has_decimals")
    agg = p.groupBy("path").agg(
        F.count_if(plain).alias("plain_integers"),
        F.count_if(plain & (F.pmod(F.abs(F.col("p.number")), F.lit(100)) != 0)).alias("non_multiples"),
        F.coalesce(F.bool_or(F.col("p.number").isNotNull() & F.col("p.has_decimals")), F.lit(False)).alias("has_decimals"),
    )
    req = (requested_mode or "auto").strip().lower()
    auto = F.when(
        F.col("has_decimals") | (F.col("plain_integers") == 0) | (F.col("non_multiples") * 10 < F.col("plain_integers") * 3),
        F.lit("major"),
    ).otherwise(F.lit("minor"))
    mode = F.lit(req) if req in ("major", "minor") else auto
    return agg.select(
        "path",
        F.col("plain_integers").cast("bigint").alias("plain_integers"),
        F.col("non_multiples").cast("bigint").alias("non_multiples"),
        "has_decimals",
        mode.alias("mode"),
    )


def normalize_amounts(bound: DataFrame, units: DataFrame) -> DataFrame:
    """Amount cells of delimited files to signed minor units under their file's unit mode."""
    rows = bound.where(F.col("format") == "csv") if "format" in bound.columns else bound
    j = rows.where(F.col("has_amount")).join(units.select("path", "mode"), "path", "left")
    parsed = with_amount_parts(j, "amount_text", "_ap")
    return parsed.select(
        "path", "row_no", F.col("amount_text"),
        parsed_amount_minor(F.col("_ap"), F.col("mode")).alias("amount_minor"),
    )


def normalize_dates(bound: DataFrame) -> DataFrame:
    """Date cells to UTC instants (null when blank or not a real date)."""
    rows = bound.where(F.col("has_date")).select("path", "row_no", "date_text")
    return with_statement_date(rows, "date_text", "date")


def normalized_currency(text: Column, default_currency: str | None = "RUB") -> Column:
    """Three letters A-Z after upper-casing and removing everything else; else the default."""
    letters = F.regexp_replace(F.upper(F.coalesce(text, F.lit(""))), "[^A-Z]", "")
    return F.when(F.length(letters) == 3, letters).otherwise(F.lit(default_currency))


def normalize_fields(bound: DataFrame, default_currency: str = "RUB") -> DataFrame:
    """Currency code with default, and trimmed merchant and description text."""
    return bound.select(
        "path", "row_no",
        normalized_currency(F.col("currency_text"), default_currency).alias("currency"),
        clean_text(F.col("merchant_text")).alias("merchant"),
        clean_text(F.col("description_text")).alias("description"),
    )


def with_transaction_id(bound: DataFrame) -> DataFrame:
    """Add raw_source, transaction_id and whether the file gave the id (``_id_given``).

    The id is the bank's when given, else '<raw_source>:<n>' counting blank-id
    rows of the file from 1. The counter is a running sum per file; a statement
    file is a bounded unit.
    """
    raw_source = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    tid = utrim(F.col("transaction_id_text"))
    blank = tid.isNull() | (tid == "")
    w = Window.partitionBy("path").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum(blank.cast("int")).over(w)
    return bound.select(
        "*", raw_source.alias("raw_source"), (~blank).alias("_id_given"),
        F.when(blank, F.concat(raw_source, F.lit(":"), n.cast("string"))).otherwise(tid).alias("transaction_id"),
    )


def assign_transaction_ids(bound: DataFrame) -> DataFrame:
    """Bank id or generated id of every data row."""
    return with_transaction_id(bound).select("path", "row_no", "raw_source", "transaction_id")


def typed_rows(bound: DataFrame, units: DataFrame, default_currency: str = "RUB") -> DataFrame:
    """All data rows of files with date and amount columns, typed, before any drop.

    Parsing runs in its own projection and the final one only reads its
    results, which keeps each generated stage small.
    """
    j = with_transaction_id(bound).join(units.select("path", "mode"), "path", "left")
    parsed = with_statement_date(with_amount_parts(j, "amount_text", "_ap"), "date_text", "_date")
    return parsed.select(
        "user_id", "path", "transaction_id", "raw_source",
        F.col("row_no").alias("row_seq"),
        F.col("_date").alias("date"),
        parsed_amount_minor(F.col("_ap"), F.col("mode")).alias("amount"),
        normalized_currency(F.col("currency_text"), default_currency).alias("currency"),
        clean_text(F.col("merchant_text")).alias("merchant"),
        clean_text(F.col("description_text")).alias("description"),
        clean_text(F.col("account_text")).alias("account"),
        F.upper(clean_text(F.col("country_text"))).alias("country"),
        "has_date", "has_amount", "has_currency", "has_merchant", "has_description", "has_transaction_id",
        (F.col("date_text").isNotNull() & (utrim(F.col("date_text")) != "")).alias("_date_given"),
        (F.col("amount_text").isNotNull() & (utrim(F.col("amount_text")) != "")).alias("_amount_given"),
        "_id_given",
    )


LEDGER_IMPORT_COLUMNS = [
    "user_id", "path", "transaction_id", "raw_source", "row_seq", "date", "amount", "currency",
    "merchant", "description", "account", "country",
]


def import_report(profiles: DataFrame, files: DataFrame, typed: DataFrame, units: DataFrame) -> DataFrame:
    """Per uploaded file: status, row counts, invalid values, unit mode and missing columns."""
    per_file = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("date").isNull() & F.col("amount").isNull()).alias("rows_dropped"),
        F.count_if(F.col("_date_given") & F.col("date").isNull()).alias("invalid_dates"),
        F.count_if(F.col("_amount_given") & F.col("amount").isNull()).alias("invalid_amounts"),
        F.max(F.col("has_date").cast("int")).alias("has_date"),
        F.max(F.col("has_amount").cast("int")).alias("has_amount"),
        F.array_sort(F.array_compact(F.array(
            *[F.when(~F.bool_or(F.col(f"has_{t}")), F.lit(t)) for t in OPTIONAL_TARGETS]
        ))).alias("missing_columns"),
    )
    p = profiles.join(files.select("path", "length"), "path", "left").join(per_file, "path", "left").join(
        units.select("path", F.col("mode").alias("amount_mode")), "path", "left"
    )
    status = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("format") == "pdf", F.lit("unparsable"))
        .when(~F.col("readable"), F.lit("unparsable"))
        .when(F.coalesce(F.col("rows_total"), F.lit(0)) == 0, F.lit("empty"))
        .when((F.col("has_date") != 1) | (F.col("has_amount") != 1), F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"

    def count(c: str) -> Column:
        return F.when(ok, F.col(c)).otherwise(F.lit(0)).cast("bigint")

    return p.select(
        "path", "user_id", "format", "encoding",
        status.alias("status"),
        count("rows_total").alias("rows_total"),
        F.when(ok, F.col("rows_total") - F.col("rows_dropped")).otherwise(F.lit(0)).cast("bigint").alias("rows_kept"),
        count("rows_dropped").alias("rows_dropped"),
        count("invalid_dates").alias("invalid_dates"),
        count("invalid_amounts").alias("invalid_amounts"),
        F.when(ok, F.col("amount_mode")).alias("amount_mode"),
        F.when(ok, F.col("missing_columns")).otherwise(F.array().cast("array<string>")).alias("missing_columns"),
    )


def imported_rows(typed: DataFrame, report: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows of files whose report says 'ok', without rows lacking both date and amount.

    ``carry`` names further columns of the typed rows to return.
    """
    ok = report.where(F.col("status") == "ok").select("path")
    rows = typed.join(ok, "path", "left_semi").where(F.col("date").isNotNull() | F.col("amount").isNotNull())
    return rows.select(*LEDGER_IMPORT_COLUMNS, *carry)


def differences_from_ledger(imported: DataFrame, ledger: DataFrame) -> DataFrame:
    """Imported rows that the conformed ledger lacks ('missing') or holds with other values ('different').

    Rows meet on user, file and position, which spreads a user's rows over all
    tasks; copies of a ledger row count once. ``imported`` carries ``_id_given``:
    generated ids are not compared.
    """
    key = ["user_id", "raw_source", "row_seq"]
    fields = ["date", "amount", "currency", "merchant", "description", "transaction_id"]
    partners = ledger.groupBy(*key).agg(F.min(F.struct(*fields)).alias("p"))
    j = imported.join(partners, key, "left")

    def differs(name: str) -> Column:
        unequal = ~F.col(name).eqNullSafe(F.col("p")[name])
        return unequal & F.col("_id_given") if name == "transaction_id" else unequal

    missing = F.col("p").isNull()
    differing = F.array_compact(F.array(*[F.when(~missing & differs(c), F.lit(c)) for c in sorted(fields)]))
    return j.select("*", differing.alias("differing_fields")).where(missing | (F.size("differing_fields") > 0)).select(
        "user_id", "path", "raw_source", "row_seq",
        F.when(missing, F.lit("missing")).otherwise(F.lit("different")).alias("status"),
        "differing_fields", *fields, *[F.col("p")[c].alias(f"ledger_{c}") for c in fields],
    )


AMOUNT_MODES = ("auto", "major", "minor")


def compare_import_settings(bound: DataFrame, units: DataFrame, bases: DataFrame) -> DataFrame:
    """What every file amounts to under each amount mode, with the user's base currency where the file names none.

    ``units`` holds the mode inferred per file and ``bases`` each user's ``base_currency``. A row is parsed once for
    all modes, and users are looked up for a file's currencies, not for its rows.
    """
    rows = with_amount_parts(bound.where("has_date and has_amount"), "amount_text", "_ap")
    rows = with_statement_date(rows, "date_text", "_date").select(
        "path", "user_id", "_date",
        normalized_currency(F.col("currency_text"), None).alias("currency"),
        *[parsed_amount_minor(F.col("_ap"), F.lit(mode)).alias(mode) for mode in ("major", "minor")],
    )
    imported = rows.where("_date is not null or major is not null or minor is not null")
    totals = [F.count(F.lit(1)).alias("row_count")]
    for mode in ("major", "minor"):
        totals += [
            F.sum(F.greatest(-F.col(mode), F.lit(0))).alias(f"{mode}_expense"),
            F.sum(F.greatest(F.col(mode), F.lit(0))).alias(f"{mode}_income"),
        ]
    per_currency = imported.groupBy("path", "user_id", "currency").agg(*totals)
    per_currency = per_currency.join(bases, "user_id", "left").join(units.select("path", "mode"), "path")
    settings = F.explode(F.array(*[
        F.struct(F.lit(m).alias("requested"), (F.col("mode") if m == "auto" else F.lit(m)).alias("used")) for m in AMOUNT_MODES
    ]))

    def total(kind: str) -> Column:
        chosen = F.when(F.col("s.used") == "major", F.col(f"major_{kind}")).otherwise(F.col(f"minor_{kind}"))
        return F.coalesce(F.sum(chosen), F.lit(0)).cast("bigint").alias(f"{kind}_minor")

    return per_currency.withColumn("s", settings).groupBy(
        "path", "user_id",
        F.col("s.requested").alias("requested_mode"),
        F.coalesce("currency", "base_currency", F.lit("RUB")).alias("currency"),
        F.col("s.used").alias("interpreted_mode"),
    ).agg(F.sum("row_count").alias("row_count"), total("expense"), total("income"))


def stored_counts(report: DataFrame, consent: DataFrame) -> DataFrame:
    """Per user with uploads: files, rejected files, imported rows, and the rows that consent lets be stored."""
    per_user = report.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") != "ok").alias("rejected_files"),
        F.sum("rows_kept").alias("imported_rows"),
    )
    j = per_user.join(consent, "user_id", "left").withColumn(
        "consent_pii_storage", F.coalesce("consent_pii_storage", F.lit(False))
    )
    return j.select(
        "user_id", "files", "rejected_files", "imported_rows", "consent_pii_storage",
        F.when(F.col("consent_pii_storage"), F.col("imported_rows")).otherwise(F.lit(0)).alias("stored_rows"),
    )
