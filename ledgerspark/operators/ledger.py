"""The conformed ledger and the row-level views every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import minor_to_major
from ledgerspark.functions.text import clean_code, clean_text

SCOPE = ["user_id", "currency"]

LEDGER_COLUMNS = [
    "transaction_id", "user_id", "raw_source", "row_seq", "date", "amount",
    "currency", "merchant", "description", "account", "country", "category",
    "merchant_display",
]

STORED_COLUMNS = [
    "transaction_id", "user_id", "raw_source", "row_seq", "date", "amount",
    "currency", "merchant", "description", "account", "country", "category",
    "bank_category", "imported_at",
]


def _col_or_null(df: DataFrame, name: str, dtype: str):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def conform_ledger(transactions: DataFrame) -> DataFrame:
    """One clean schema for stored ledger rows, one output row per input row.

    Codes are trimmed and upper-cased, text is trimmed (Unicode white space),
    nulls become '', a null category becomes 'uncategorized' ('' is kept), and
    ``merchant_display`` is the merchant, else the description, else 'Unknown'.
    A single projection: it stays inside the scan's code-generated stage.
    """
    t = transactions
    merchant = clean_text(_col_or_null(t, "merchant", "string"))
    description = clean_text(_col_or_null(t, "description", "string"))
    return t.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("raw_source").cast("string").alias("raw_source"),
        F.col("row_seq").cast("bigint").alias("row_seq"),
        F.col("date").cast("timestamp").alias("date"),
        F.col("amount").cast("bigint").alias("amount"),
        clean_code(_col_or_null(t, "currency", "string")).alias("currency"),
        merchant.alias("merchant"),
        description.alias("description"),
        clean_text(_col_or_null(t, "account", "string")).alias("account"),
        clean_code(_col_or_null(t, "country", "string")).alias("country"),
        F.coalesce(_col_or_null(t, "category", "string"), F.lit("uncategorized")).alias("category"),
        F.when(merchant != "", merchant)
        .when(description != "", description)
        .otherwise(F.lit("Unknown"))
        .alias("merchant_display"),
    )


def drop_empty_rows(transactions: DataFrame) -> DataFrame:
    """Drop only rows whose date and amount are both null; everything else is unchanged."""
    return transactions.where(F.col("date").isNotNull() | F.col("amount").isNotNull())


def filter_transactions(ledger: DataFrame, currency: str = "__all__", account: str = "__all__") -> DataFrame:
    """Restrict a conformed ledger to one currency (any case) and one account (exact).

    The value '__all__' switches a filter off. The predicates are plain column
    comparisons, so they reach the Parquet scan when the ledger is stored conformed.
    """
    out = ledger
    if currency != "__all__":
        out = out.where(F.col("currency") == F.lit((currency or "").strip().upper()))
    if account != "__all__" and "account" in ledger.columns:
        out = out.where(F.col("account") == F.lit(account))
    return out


def expense_rows(ledger: DataFrame, amount_column: str = "amount") -> DataFrame:
    """Expense rows (amount < 0) with ``expense_minor`` = -amount; undated rows stay."""
    return ledger.where(F.col(amount_column) < 0).withColumn(
        "expense_minor", -F.col(amount_column)
    )


def scope_values(ledger: DataFrame) -> DataFrame:
    """Per user: sorted distinct accounts and currencies, and candidate base currencies.

    Distinct values are reduced with a partial aggregate before the shuffle, so a
    user with many rows only ships its few distinct accounts and currencies.
    """
    per_user = ledger.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("account") != "", F.col("account")))).alias("accounts"),
        F.array_sort(F.collect_set(F.when(F.col("currency") != "", F.col("currency")))).alias("currencies"),
    )
    return per_user.select(
        "user_id",
        "accounts",
        "currencies",
        F.array_sort(
            F.array_union(F.col("currencies"), F.array(F.lit("EUR"), F.lit("RUB"), F.lit("USD")))
        ).alias("base_candidates"),
    )


def preview_transactions(ledger: DataFrame, limit: int = 50) -> DataFrame:
    """Each user's first ``limit`` rows in file order (raw_source, row_seq).

    ``row_number() <= limit`` is planned as a window group limit, which keeps
    only the top rows per user before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("raw_source").asc(), F.col("row_seq").asc())
    ranked = ledger.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
    return ranked.select(
        "user_id",
        F.col("position").cast("int").alias("position"),
        "transaction_id",
        "date",
        "merchant",
        "description",
        "category",
        minor_to_major(F.col("amount")).alias("amount_major"),
    )


# Reference SQL (DuckDB) for the conformed ledger, used as the base of other
# reference queries. Trimming covers Unicode white space, as in conform_ledger.
_TRIM = r"'^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$'"
CONFORMED_LEDGER_SQL = f"""
SELECT transaction_id, user_id, raw_source, row_seq,
       date AT TIME ZONE 'UTC' AS date, amount,
       upper(coalesce(regexp_replace(currency, {_TRIM}, '', 'g'), '')) AS currency,
       coalesce(regexp_replace(merchant, {_TRIM}, '', 'g'), '') AS merchant,
       coalesce(regexp_replace(description, {_TRIM}, '', 'g'), '') AS description,
       coalesce(regexp_replace(account, {_TRIM}, '', 'g'), '') AS account,
       upper(coalesce(regexp_replace(country, {_TRIM}, '', 'g'), '')) AS country,
       coalesce(category, 'uncategorized') AS category,
       CASE WHEN coalesce(regexp_replace(merchant, {_TRIM}, '', 'g'), '') <> ''
            THEN regexp_replace(merchant, {_TRIM}, '', 'g')
            WHEN coalesce(regexp_replace(description, {_TRIM}, '', 'g'), '') <> ''
            THEN regexp_replace(description, {_TRIM}, '', 'g')
            ELSE 'Unknown' END AS merchant_display
FROM transactions
"""

SCOPE_VALUES_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT user_id,
       list_sort(list_distinct(list(account) FILTER (WHERE account <> ''))) AS accounts,
       list_sort(list_distinct(list(currency) FILTER (WHERE currency <> ''))) AS currencies,
       list_sort(list_distinct(list_concat(list(currency) FILTER (WHERE currency <> ''), ['EUR', 'RUB', 'USD'])))
           AS base_candidates
FROM ledger GROUP BY user_id
"""

CONFORM_LEDGER_SQL = CONFORMED_LEDGER_SQL

DROP_EMPTY_ROWS_SQL = "SELECT * FROM transactions WHERE date IS NOT NULL OR amount IS NOT NULL"

FILTER_TRANSACTIONS_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT * FROM ledger WHERE currency = 'RUB' AND account = 'card_1'
"""

EXPENSE_ROWS_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT *, -amount AS expense_minor FROM ledger WHERE amount < 0
"""

PREVIEW_TRANSACTIONS_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY raw_source, row_seq) AS position FROM ledger)
SELECT user_id, CAST(position AS INTEGER) AS position, transaction_id, date, merchant, description, category,
       amount / 100.0 AS amount_major
FROM r WHERE position <= 50
"""
