"""Where the money went: per-scope expense and income aggregates.

Every function takes a conformed ledger, the scope keys (normally
``["user_id", "currency"]``; ``["user_id", "base_currency"]`` for converted
amounts) and the amount column. An expense is a row with amount < 0, worth
-amount; repeated rows count each time. All aggregates are plain grouped
aggregates, so Spark runs a partial aggregate before each shuffle and ships
one row per group and partition, however skewed a scope is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import minor_to_major, pct_half_even
from ledgerspark.operators.ledger import CONFORMED_LEDGER_SQL

SCOPE = ["user_id", "currency"]


def _expense(amount_column: str):
    a = F.col(amount_column)
    return F.when(a < 0, -a)


def _month_index(ts):
    """Months since year 0 of a UTC instant, so that calendar month steps are integers."""
    return F.year(ts) * 12 + F.month(ts) - 1


def expenses_by_category(ledger: DataFrame, keys: list[str] = SCOPE, amount_column: str = "amount") -> DataFrame:
    """Per scope and exact category: expense total and its share of the scope's expenses.

    The share's denominator is a window over the already aggregated rows (a few
    per scope), not over the ledger.
    """
    per_cat = (
        ledger.where(F.col(amount_column) < 0)
        .groupBy(*keys, "category")
        .agg(F.sum(-F.col(amount_column)).cast("bigint").alias("expense_minor"))
    )
    total = F.sum("expense_minor").over(Window.partitionBy(*keys))
    return per_cat.select(
        *keys,
        "category",
        "expense_minor",
        minor_to_major(F.col("expense_minor")).alias("expense_major"),
        pct_half_even(F.col("expense_minor"), total).alias("share_percent"),
    )


def monthly_expenses(ledger: DataFrame, keys: list[str] = SCOPE, amount_column: str = "amount") -> DataFrame:
    """Per scope and UTC calendar month with dated expenses: total and 'yyyy-MM' label."""
    per_month = (
        ledger.where((F.col(amount_column) < 0) & F.col("date").isNotNull())
        .groupBy(*keys, F.date_trunc("month", F.col("date")).alias("month"))
        .agg(F.sum(-F.col(amount_column)).cast("bigint").alias("expense_minor"))
    )
    return per_month.select(
        *keys,
        "month",
        "expense_minor",
        minor_to_major(F.col("expense_minor")).alias("expense_major"),
        F.date_format("month", "yyyy-MM").alias("month_label"),
    )


#: A forecast looks back at so many months with expenses.
FORECAST_MONTHS = 24


def forecast_expenses(monthly: DataFrame, keys: list[str] = SCOPE) -> DataFrame:
    """Each scope's expected expense for the month after its latest, and for every month it had before.

    The forecast is the median of up to ``FORECAST_MONTHS`` earlier months of the scope (of an even number, the
    lower of the two in the middle), which a single large purchase doesn't move. ``monthly`` comes from
    ``monthly_expenses``. Every month forecasts the one that follows, so a single sorted pass is enough.
    """
    in_order = Window.partitionBy(*keys).orderBy("month")
    known = F.sort_array(F.collect_list("expense_minor").over(in_order.rowsBetween(1 - FORECAST_MONTHS, 0)))
    following = F.coalesce(F.lead("month").over(in_order), F.col("month") + F.expr("interval 1 month"))
    rows = monthly.select(
        *keys, following.alias("month"), known.alias("known"), F.lead("expense_minor").over(in_order).alias("actual_minor")
    )
    middle = F.get("known", F.floor((F.size("known") - 1) / 2).cast("int"))
    return rows.select(*keys, "month", middle.alias("forecast_minor"), "actual_minor")


def period_comparison(
    ledger: DataFrame, months: int = 3, keys: list[str] = SCOPE, amount_column: str = "amount"
) -> DataFrame:
    """The last N calendar months (ending at the scope's latest expense month) against the N before.

    One row per scope present in the ledger. The ledger is reduced to one row
    per (scope, month) first; the latest month and the two window sums are then
    computed on that small table.
    """
    n = months if months and months > 0 else 1
    monthly = ledger.groupBy(
        *keys,
        F.when((F.col(amount_column) < 0) & F.col("date").isNotNull(), _month_index(F.col("date"))).alias("mi"),
    ).agg(F.sum(_expense(amount_column)).alias("exp"))
    latest = F.max("mi").over(Window.partitionBy(*keys))
    with_latest = monthly.withColumn("latest", latest)
    off = F.col("latest") - F.col("mi")
    agg = with_latest.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when((off >= 0) & (off < n), F.col("exp"))), F.lit(0)).cast("bigint").alias("cur"),
        F.coalesce(F.sum(F.when((off >= n) & (off < 2 * n), F.col("exp"))), F.lit(0)).cast("bigint").alias("prev"),
    )
    return agg.select(
        *keys,
        F.lit(n).cast("int").alias("months"),
        F.col("cur").alias("current_total_minor"),
        F.col("prev").alias("previous_total_minor"),
        (F.col("cur") - F.col("prev")).alias("delta_minor"),
        F.when(F.col("prev") != 0, pct_half_even(F.col("cur") - F.col("prev"), F.col("prev"))).alias("delta_percent"),
    )


def cashflow_totals(ledger: DataFrame, keys: list[str] = SCOPE, amount_column: str = "amount") -> DataFrame:
    """Per scope: total expense, total income and the balance, dated or not."""
    a = F.col(amount_column)
    agg = ledger.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0)).cast("bigint").alias("expense_minor"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast("bigint").alias("income_minor"),
    )
    return agg.withColumn("balance_minor", F.col("income_minor") - F.col("expense_minor"))


def trailing_income(
    ledger: DataFrame, months: int = 3, keys: list[str] = SCOPE, amount_column: str = "amount"
) -> DataFrame:
    """Income over the N calendar months up to the scope's latest dated row, both ends included.

    The anchor per scope is a grouped max; it is joined back to the income rows
    only (the anchor table has one row per scope, so AQE broadcasts it when small).
    """
    anchors = ledger.groupBy(*keys).agg(F.max("date").alias("anchor"))
    anchors = anchors.withColumn(
        "window_start", F.expr(f"timestampadd(MONTH, {-int(months)}, anchor)")
    )
    a = F.col(amount_column)
    income = ledger.where((a > 0) & F.col("date").isNotNull()).select(*keys, "date", amount_column)
    joined = income.join(anchors, keys, "inner").where(
        (F.col("date") >= F.col("window_start")) & (F.col("date") <= F.col("anchor"))
    )
    sums = joined.groupBy(*keys).agg(F.sum(amount_column).cast("bigint").alias("income_minor"))
    return anchors.join(sums, keys, "left").select(
        *keys, "anchor", "window_start", F.coalesce(F.col("income_minor"), F.lit(0)).cast("bigint").alias("income_minor")
    )


def merchant_expenses(ledger: DataFrame, keys: list[str] = SCOPE, amount_column: str = "amount") -> DataFrame:
    """Per scope and exact merchant_display: expense count and total (undated included)."""
    return (
        ledger.where(F.col(amount_column) < 0)
        .groupBy(*keys, "merchant_display")
        .agg(
            F.count(F.lit(1)).alias("expense_count"),
            F.sum(-F.col(amount_column)).cast("bigint").alias("expense_minor"),
        )
    )


def top_merchants(
    ledger: DataFrame, limit: int = 10, keys: list[str] = SCOPE, amount_column: str = "amount"
) -> DataFrame:
    """Each scope's merchants with the largest expense totals, ranked from 1.

    Order: expense desc, transactions desc, merchant by code point. The rank
    filter is planned as a window group limit on the aggregated rows.
    """
    return largest_merchants(merchant_expenses(ledger, keys, amount_column), limit, keys)


def largest_merchants(per_merchant: DataFrame, limit: int = 10, keys: list[str] = SCOPE) -> DataFrame:
    """``top_merchants`` of totals that ``merchant_expenses`` or ``spending_totals`` has found."""
    k = limit if limit and limit >= 1 else 1
    w = Window.partitionBy(*keys).orderBy(
        F.col("expense_minor").desc(), F.col("expense_count").desc(), F.col("merchant_display").asc()
    )
    ranked = per_merchant.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        F.col("merchant_display").alias("merchant"),
        F.col("expense_count").alias("transactions"),
        "expense_minor",
        minor_to_major(F.col("expense_minor")).alias("expense_major"),
    )


def spending_totals(ledger: DataFrame, keys: list[str] = SCOPE) -> DataFrame:
    """All that grouped spending tables need, from one pass over the ledger by grouping sets.

    Rows with ``by_month`` have the expenses of a category and calendar month as ``amount`` (below 0, or null if there
    were none) and the month as ``date``; they can stand in for the ledger wherever only totals count, and every
    scope has one. The other rows have a merchant's ``expense_count`` and ``expense_minor``.
    """
    month = F.date_trunc("month", F.col("date")).alias("date")
    rows = ledger.select(*keys, "category", month, "merchant_display", _expense("amount").alias("expense"))
    sets = [[*keys, "category", "date"], [*keys, "merchant_display"]]
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *keys, "category", "date", "merchant_display").agg(
        (F.grouping("merchant_display") == 1).alias("by_month"),
        F.count("expense").alias("expense_count"),
        F.sum("expense").cast("bigint").alias("expense_minor"),
    )
    return totals.where("by_month or expense_count > 0").withColumn("amount", F.when(F.col("by_month"), -F.col("expense_minor")))


def _pct_sql(num: str, den: str) -> str:
    """SQL for 100 * num / den rounded half to even at 2 decimals (num >= 0, den > 0)."""
    q = f"(({num}) * 10000) // ({den})"
    r = f"(({num}) * 10000) % ({den})"
    return f"(({q}) + CASE WHEN 2 * ({r}) > ({den}) OR (2 * ({r}) = ({den}) AND ({q}) % 2 = 1) THEN 1 ELSE 0 END) / 100.0"


# Reference SQL (DuckDB) over the stored tables for the per-scope aggregates.
EXPENSES_BY_CATEGORY_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
per_cat AS (
  SELECT user_id, currency, category, CAST(sum(-amount) AS BIGINT) AS expense_minor
  FROM ledger WHERE amount < 0 GROUP BY user_id, currency, category),
tot AS (SELECT user_id, currency, CAST(sum(expense_minor) AS BIGINT) AS total FROM per_cat GROUP BY user_id, currency)
SELECT p.user_id, p.currency, p.category, p.expense_minor, p.expense_minor / 100.0 AS expense_major,
       {_pct_sql("p.expense_minor", "t.total")} AS share_percent
FROM per_cat p JOIN tot t USING (user_id, currency)
"""

MONTHLY_EXPENSES_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT user_id, currency, date_trunc('month', date) AS month, CAST(sum(-amount) AS BIGINT) AS expense_minor,
       CAST(sum(-amount) AS BIGINT) / 100.0 AS expense_major, strftime(date_trunc('month', date), '%Y-%m') AS month_label
FROM ledger WHERE amount < 0 AND date IS NOT NULL GROUP BY user_id, currency, date_trunc('month', date)
"""

FORECAST_EXPENSES_SQL = f"""
WITH monthly AS ({MONTHLY_EXPENSES_SQL})
SELECT user_id, currency, coalesce(lead(month) OVER scope, month + INTERVAL 1 MONTH) AS month,
       quantile_disc(expense_minor, 0.5) OVER (scope ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS forecast_minor,
       lead(expense_minor) OVER scope AS actual_minor
FROM monthly WINDOW scope AS (PARTITION BY user_id, currency ORDER BY month)
"""

CASHFLOW_TOTALS_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT user_id, currency,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS expense_minor,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS income_minor,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) - coalesce(sum(-amount) FILTER (WHERE amount < 0), 0)
            AS BIGINT) AS balance_minor
FROM ledger GROUP BY user_id, currency
"""

TOP_MERCHANTS_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
m AS (
  SELECT user_id, currency, merchant_display AS merchant, count(*) AS transactions,
         CAST(sum(-amount) AS BIGINT) AS expense_minor
  FROM ledger WHERE amount < 0 GROUP BY user_id, currency, merchant_display),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, currency
                               ORDER BY expense_minor DESC, transactions DESC, merchant) AS rank
  FROM m)
SELECT user_id, currency, CAST(rank AS INTEGER) AS rank, merchant, transactions, expense_minor,
       expense_minor / 100.0 AS expense_major
FROM r WHERE rank <= 10
"""


def _signed_pct_sql(num: str, den: str) -> str:
    """SQL for 100 * num / den rounded half to even at 2 decimals, any sign of num (den > 0)."""
    return f"sign({num}) * {_pct_sql(f'abs({num})', den)}"


PERIOD_COMPARISON_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
m AS (
  SELECT user_id, currency,
         CASE WHEN amount < 0 AND date IS NOT NULL THEN year(date) * 12 + month(date) - 1 END AS mi,
         sum(CASE WHEN amount < 0 THEN -amount END) AS exp
  FROM ledger GROUP BY ALL),
l AS (SELECT *, max(mi) OVER (PARTITION BY user_id, currency) AS latest FROM m),
a AS (
  SELECT user_id, currency,
         CAST(coalesce(sum(exp) FILTER (WHERE latest - mi BETWEEN 0 AND 2), 0) AS BIGINT) AS cur,
         CAST(coalesce(sum(exp) FILTER (WHERE latest - mi BETWEEN 3 AND 5), 0) AS BIGINT) AS prev
  FROM l GROUP BY user_id, currency)
SELECT user_id, currency, 3 AS months, cur AS current_total_minor, prev AS previous_total_minor,
       cur - prev AS delta_minor,
       CASE WHEN prev <> 0 THEN {_signed_pct_sql("(cur - prev)", "prev")} END AS delta_percent
FROM a
"""

TRAILING_INCOME_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
a AS (SELECT user_id, currency, max(date) AS anchor, max(date) - INTERVAL 3 MONTH AS window_start
      FROM ledger GROUP BY user_id, currency)
SELECT a.user_id, a.currency, a.anchor, a.window_start,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.amount > 0 AND l.date BETWEEN a.window_start AND a.anchor), 0)
            AS BIGINT) AS income_minor
FROM a LEFT JOIN ledger l USING (user_id, currency)
GROUP BY a.user_id, a.currency, a.anchor, a.window_start
"""

CONSOLIDATED_EXPENSES_BY_CATEGORY_SQL_TEMPLATE = """
WITH ledger AS ({source}),
per_cat AS (
  SELECT user_id, base_currency, category, CAST(sum(-amount_base) AS BIGINT) AS expense_minor
  FROM ledger WHERE amount_base < 0 GROUP BY user_id, base_currency, category),
tot AS (SELECT user_id, base_currency, CAST(sum(expense_minor) AS BIGINT) AS total FROM per_cat GROUP BY ALL)
SELECT p.user_id, p.base_currency, p.category, p.expense_minor, p.expense_minor / 100.0 AS expense_major,
       {pct} AS share_percent
FROM per_cat p JOIN tot t USING (user_id, base_currency)
"""

CONSOLIDATED_MONTHLY_EXPENSES_SQL_TEMPLATE = """
WITH ledger AS ({source})
SELECT user_id, base_currency, date_trunc('month', date) AS month, CAST(sum(-amount_base) AS BIGINT) AS expense_minor,
       CAST(sum(-amount_base) AS BIGINT) / 100.0 AS expense_major, strftime(date_trunc('month', date), '%Y-%m') AS month_label
FROM ledger WHERE amount_base < 0 AND date IS NOT NULL GROUP BY user_id, base_currency, date_trunc('month', date)
"""


def monthly_category_expenses(ledger: DataFrame, keys: list[str] = SCOPE, amount_column: str = "amount") -> DataFrame:
    """Per scope, exact category and UTC month with dated expenses: the total (the trend behind growth advice)."""
    per = (
        ledger.where((F.col(amount_column) < 0) & F.col("date").isNotNull())
        .groupBy(*keys, "category", F.date_trunc("month", F.col("date")).alias("month"))
        .agg(F.sum(-F.col(amount_column)).cast("bigint").alias("expense_minor"))
    )
    return per.select(
        *keys, "category", "month", "expense_minor",
        minor_to_major(F.col("expense_minor")).alias("expense_major"),
        F.date_format("month", "yyyy-MM").alias("month_label"),
    )


CASHFLOW_BY_ACCOUNT_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT user_id, currency, account,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS expense_minor,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS income_minor,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) - coalesce(sum(-amount) FILTER (WHERE amount < 0), 0)
            AS BIGINT) AS balance_minor
FROM ledger GROUP BY user_id, currency, account
"""

MONTHLY_CATEGORY_EXPENSES_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL})
SELECT user_id, currency, category, date_trunc('month', date) AS month, CAST(sum(-amount) AS BIGINT) AS expense_minor,
       CAST(sum(-amount) AS BIGINT) / 100.0 AS expense_major, strftime(date_trunc('month', date), '%Y-%m') AS month_label
FROM ledger WHERE amount < 0 AND date IS NOT NULL GROUP BY user_id, currency, category, date_trunc('month', date)
"""

CONSOLIDATED_PERIOD_COMPARISON_SQL_TEMPLATE = """
WITH ledger AS (SELECT * FROM ({source}) WHERE amount_base IS NOT NULL),
m AS (
  SELECT user_id, base_currency,
         CASE WHEN amount_base < 0 AND date IS NOT NULL THEN year(date) * 12 + month(date) - 1 END AS mi,
         sum(CASE WHEN amount_base < 0 THEN -amount_base END) AS exp
  FROM ledger GROUP BY ALL),
l AS (SELECT *, max(mi) OVER (PARTITION BY user_id, base_currency) AS latest FROM m),
a AS (
  SELECT user_id, base_currency,
         CAST(coalesce(sum(exp) FILTER (WHERE latest - mi BETWEEN 0 AND 2), 0) AS BIGINT) AS cur,
         CAST(coalesce(sum(exp) FILTER (WHERE latest - mi BETWEEN 3 AND 5), 0) AS BIGINT) AS prev
  FROM l GROUP BY user_id, base_currency)
SELECT user_id, base_currency, 3 AS months, cur AS current_total_minor, prev AS previous_total_minor,
       cur - prev AS delta_minor,
       CASE WHEN prev <> 0 THEN {pct} END AS delta_percent
FROM a
"""
