"""Anomaly detection: high amounts, rare merchants and country switches.

A scope of ordinary size is judged where its rows are: they are shuffled once,
and baselines and the country chain are windows over them. For large scopes,
baselines are grouped aggregates (one row per scope, or per scope and merchant)
that are joined back to the rows, and the country chain uses the bucketed
previous-row lookup, so no large scope is sorted in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import minor_to_major
from ledgerspark.functions.sequence import HOUR_US, split_by_size, with_previous
from ledgerspark.operators.ledger import CONFORMED_LEDGER_SQL
from ledgerspark.operators.spending import merchant_expenses

SCOPE = ["user_id", "currency"]
#: A scope with more rows than this is spread over tasks.
LARGE_SCOPE = 10_000
#: The ledger columns that judging needs; all are returned with the flags.
JUDGED_COLUMNS = [
    "transaction_id", "user_id", "raw_source", "row_seq", "date", "amount", "currency", "merchant_display", "country",
]


@dataclass(frozen=True)
class AnomalyThresholds:
    """Rule settings: high-amount multiplier, rare share and count, switch window."""

    high_amount_multiplier: Decimal = Decimal("3")
    rare_merchant_share: Decimal = Decimal("0.05")
    rare_merchant_count: int = 1
    country_switch_hours: int = 48


DEFAULT = AnomalyThresholds()


def _average(total: Column, count: Column) -> Column:
    """Average expense, half-up; 0 without expenses. Neither is below 0."""
    rest = total % count
    whole = F.call_function("div", total, count)
    return F.when(count > 0, whole + (rest >= count - rest).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def _high_amount(average: Column, thresholds: AnomalyThresholds) -> Column:
    """The amount above which an expense is high, for a scope's average expense."""
    mult = F.lit(thresholds.high_amount_multiplier).cast("decimal(20,6)")
    return F.round(average.cast("decimal(19,0)") * mult, 0).cast("bigint")


def _is_rare(expense: Column, count: Column, total: Column, thresholds: AnomalyThresholds) -> Column:
    """Whether a merchant's expenses are a small share of the scope's total, or few."""
    ratio = F.lit(thresholds.rare_merchant_share).cast("decimal(20,10)")
    small = expense.cast("decimal(38,0)") <= total.cast("decimal(28,0)") * ratio
    return (count <= thresholds.rare_merchant_count) | small


def _switched(country: Column, date: Column, previous: Column, previous_date: Column, thresholds: AnomalyThresholds) -> Column:
    """Whether the country differs from the previous one within the switch window."""
    gap_us = F.unix_micros(date) - F.unix_micros(previous_date)
    flag = previous.isNotNull() & (previous != country) & (gap_us <= F.lit(thresholds.country_switch_hours * 3_600_000_000))
    return F.coalesce(flag, F.lit(False))


def user_baseline(ledger: DataFrame, thresholds: AnomalyThresholds = DEFAULT, keys: list[str] = SCOPE) -> DataFrame:
    """Per scope: expense count, average expense (half-up) and the high-amount threshold."""
    a = F.col("amount")
    agg = ledger.groupBy(*keys).agg(
        F.count_if(a < 0).alias("expense_transactions"),
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0)).alias("total"),
    )
    return agg.select(
        *keys,
        F.col("expense_transactions").cast("bigint").alias("expense_transactions"),
        _average(F.col("total"), F.col("expense_transactions")).alias("avg_expense_minor"),
    ).withColumn("high_amount_threshold_minor", _high_amount(F.col("avg_expense_minor"), thresholds))


def merchant_profile(ledger: DataFrame, thresholds: AnomalyThresholds = DEFAULT, keys: list[str] = SCOPE) -> DataFrame:
    """Per scope and merchant_display: expense count, spend, exact share and the rare flag."""
    per = merchant_expenses(ledger, keys)
    total = F.sum("expense_minor").over(Window.partitionBy(*keys))
    withtot = per.withColumn("_total", total)
    rare = _is_rare(F.col("expense_minor"), F.col("expense_count"), F.col("_total"), thresholds)
    return withtot.select(
        *keys,
        "merchant_display",
        F.col("expense_count").cast("bigint").alias("expense_count"),
        "expense_minor",
        (F.col("expense_minor").cast("double") / F.col("_total").cast("double")).alias("spend_share"),
        rare.alias("is_rare"),
    )


def _switch_chain(ledger: DataFrame, thresholds: AnomalyThresholds, keys: list[str]) -> DataFrame:
    """Eligible rows (dated, with a country) with the previous eligible row's country and date."""
    eligible = ledger.where(F.col("date").isNotNull() & (F.col("country") != ""))
    chained = with_previous(
        eligible, keys, ["date", "raw_source", "row_seq"], ["country", "date"], "date", bucket_us=HOUR_US
    )
    flag = _switched(F.col("country"), F.col("date"), F.col("prev_country"), F.col("prev_date"), thresholds)
    return chained.withColumn("_switch", flag)


def flag_high_amount(ledger: DataFrame, thresholds: AnomalyThresholds = DEFAULT, keys: list[str] = SCOPE) -> DataFrame:
    """Expenses strictly above the scope's threshold (off when the threshold is 0)."""
    base = user_baseline(ledger, thresholds, keys).select(*keys, "high_amount_threshold_minor")
    rows = ledger.where(F.col("amount") < 0).join(base, keys, "inner")
    hit = rows.where(
        (F.col("high_amount_threshold_minor") > 0) & (-F.col("amount") > F.col("high_amount_threshold_minor"))
    )
    return hit.select(
        *keys, "raw_source", "row_seq", "transaction_id",
        (-F.col("amount")).alias("expense_minor"),
        F.col("high_amount_threshold_minor").alias("threshold_minor"),
    )


def flag_rare_merchant(ledger: DataFrame, thresholds: AnomalyThresholds = DEFAULT, keys: list[str] = SCOPE) -> DataFrame:
    """Expenses at merchants that are rare in their scope's merchant profile."""
    prof = merchant_profile(ledger, thresholds, keys).where(F.col("is_rare")).select(*keys, "merchant_display")
    hit = ledger.where(F.col("amount") < 0).join(prof, keys + ["merchant_display"], "left_semi")
    return hit.select(*keys, "raw_source", "row_seq", "transaction_id", "merchant_display")


def flag_country_switch(ledger: DataFrame, thresholds: AnomalyThresholds = DEFAULT, keys: list[str] = SCOPE) -> DataFrame:
    """Rows whose country differs from the previous eligible row's within the switch window."""
    chained = _switch_chain(ledger, thresholds, keys)
    return chained.where(F.col("_switch")).select(
        *keys, "raw_source", "row_seq", "transaction_id", "country", F.col("prev_country").alias("previous_country")
    )


def _judged_by_joins(ledger: DataFrame, judged_by: DataFrame, thresholds: AnomalyThresholds, keys: list[str]) -> DataFrame:
    """The rows with ``_switch``, ``_threshold`` and ``_rare``, from baselines of ``judged_by`` that are joined to them.

    The country flag is computed on the eligible rows and the other rows are
    added back unflagged, so exact repeats keep their own flags.
    """
    chained = _switch_chain(ledger, thresholds, keys).drop("prev_country", "prev_date")
    others = ledger.where(F.col("date").isNull() | (F.col("country") == "")).withColumn("_switch", F.lit(False))
    base = user_baseline(judged_by, thresholds, keys).select(
        *keys, F.col("high_amount_threshold_minor").alias("_threshold"), "expense_transactions"
    )
    prof = merchant_profile(judged_by, thresholds, keys).select(*keys, "merchant_display", "is_rare")
    j = chained.unionByName(others).join(base, keys, "left").join(prof, keys + ["merchant_display"], "left")
    rare = F.coalesce(F.col("is_rare"), F.col("expense_transactions") > 0)
    return j.select(*ledger.columns, "_switch", "_threshold", rare.alias("_rare"))


def _judged_in_place(ledger: DataFrame, thresholds: AnomalyThresholds, keys: list[str]) -> DataFrame:
    """The same columns, judged by the rows themselves; all rows of a scope come together in one task."""
    scope, merchant = Window.partitionBy(*keys), Window.partitionBy(*keys, "merchant_display")
    before = scope.orderBy("date", "raw_source", "row_seq").rowsBetween(Window.unboundedPreceding, -1)
    eligible = F.col("date").isNotNull() & (F.col("country") != "")
    is_exp = F.col("amount") < 0
    spent = F.coalesce(F.when(is_exp, -F.col("amount")), F.lit(0))
    rows = ledger.withColumn("_before", F.last(F.when(eligible, F.struct("country", "date")), ignorenulls=True).over(before))
    switch = eligible & _switched(F.col("country"), F.col("date"), F.col("_before.country"), F.col("_before.date"), thresholds)
    rows = rows.withColumn("_switch", F.coalesce(switch, F.lit(False))).drop("_before")
    rows = rows.withColumns({"_total": F.sum(spent).over(scope), "_count": F.count_if(is_exp).over(scope)})
    rows = rows.withColumns({"_spent": F.sum(spent).over(merchant), "_times": F.count_if(is_exp).over(merchant)})
    return rows.select(
        *ledger.columns, "_switch",
        _high_amount(_average(F.col("_total"), F.col("_count")), thresholds).alias("_threshold"),
        _is_rare(F.col("_spent"), F.col("_times"), F.col("_total"), thresholds).alias("_rare"),
    )


def detect_anomalies(
    ledger: DataFrame,
    thresholds: AnomalyThresholds = DEFAULT,
    keys: list[str] = SCOPE,
    baseline_ledger: DataFrame | None = None,
    carry: tuple[str, ...] = (),
    all_ordinary: bool = False,
) -> DataFrame:
    """Every row with its three flags, score and ';'-joined reasons.

    Averages and merchant shares come from ``baseline_ledger`` when given, else
    from the judged rows themselves. A merchant that the baseline's expenses do
    not know is rare; a scope without expenses there has no rare merchants.
    ``carry`` names further ledger columns to return. ``all_ordinary`` says that no scope is large and no key null;
    a ledger that is partitioned by ``keys`` then stays so.
    """
    ledger = ledger.select(*dict.fromkeys([*JUDGED_COLUMNS, *keys, *carry]))
    if baseline_ledger is None and all_ordinary:
        j = _judged_in_place(ledger, thresholds, keys)
    elif baseline_ledger is None:
        usual, spread = split_by_size(ledger, keys, LARGE_SCOPE)
        j = _judged_in_place(usual, thresholds, keys)
        j = j.unionByName(_judged_by_joins(spread, spread, thresholds, keys))
    else:
        j = _judged_by_joins(ledger, baseline_ledger, thresholds, keys)
    is_exp = F.col("amount") < 0
    thr = F.col("_threshold")
    high = F.coalesce(is_exp & (thr > 0) & (-F.col("amount") > thr), F.lit(False))
    rare = F.coalesce(is_exp & F.col("_rare"), F.lit(False))
    switch = F.col("_switch")
    score = high.cast("int") + rare.cast("int") + switch.cast("int")
    reasons = F.concat_ws(
        ";",
        F.when(high, F.concat(F.lit("high_amount>"), thr.cast("string"))),
        F.when(rare, F.lit("rare_merchant")),
        F.when(switch, F.lit("country_switch")),
    )
    return j.select(
        *JUDGED_COLUMNS,
        high.alias("anomaly_high_amount"),
        rare.alias("anomaly_rare_merchant"),
        switch.alias("anomaly_country_switch"),
        score.alias("anomaly_score"),
        (score > 0).alias("is_anomaly"),
        reasons.alias("anomaly_reasons"),
        *carry,
    )


def anomaly_summary(anomalies: DataFrame, baseline: DataFrame, keys: list[str] = SCOPE) -> DataFrame:
    """Per scope: row counts by rule, with the baseline used."""
    counts = anomalies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("is_anomaly").alias("anomaly_rows"),
        F.count_if("anomaly_high_amount").alias("high_amount_rows"),
        F.count_if("anomaly_rare_merchant").alias("rare_merchant_rows"),
        F.count_if("anomaly_country_switch").alias("country_switch_rows"),
    )
    return counts.join(baseline, keys, "left").select(
        *keys, "total_rows", "anomaly_rows", "high_amount_rows", "rare_merchant_rows", "country_switch_rows",
        "avg_expense_minor", "high_amount_threshold_minor", "expense_transactions",
    )


def flagged_transactions(anomalies: DataFrame) -> DataFrame:
    """Review queue: anomalous rows with reason codes (thresholds cut off) and the major amount."""
    codes = F.transform(F.split(F.col("anomaly_reasons"), ";"), lambda x: F.regexp_replace(x, "[<>].*$", ""))
    return anomalies.where(F.col("is_anomaly")).select(
        "user_id", "currency", "raw_source", "row_seq", "transaction_id", "date", "merchant_display", "country",
        codes.alias("reasons"),
        minor_to_major(F.col("amount")).alias("amount_major"),
    )


# Reference SQL (DuckDB) for the two baselines, over the stored tables.
USER_BASELINE_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
agg AS (
  SELECT user_id, currency, count(*) FILTER (WHERE amount < 0) AS n,
         CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS total
  FROM ledger GROUP BY user_id, currency)
SELECT user_id, currency, n AS expense_transactions,
       CASE WHEN n > 0 THEN (2 * total + n) // (2 * n) ELSE 0 END AS avg_expense_minor,
       3 * CASE WHEN n > 0 THEN (2 * total + n) // (2 * n) ELSE 0 END AS high_amount_threshold_minor
FROM agg
"""

MERCHANT_PROFILE_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
m AS (
  SELECT user_id, currency, merchant_display, count(*) AS expense_count, CAST(sum(-amount) AS BIGINT) AS expense_minor
  FROM ledger WHERE amount < 0 GROUP BY user_id, currency, merchant_display),
t AS (SELECT user_id, currency, CAST(sum(expense_minor) AS BIGINT) AS total FROM m GROUP BY user_id, currency)
SELECT m.user_id, m.currency, m.merchant_display, m.expense_count, m.expense_minor,
       CAST(m.expense_minor AS DOUBLE) / CAST(t.total AS DOUBLE) AS spend_share,
       (20 * m.expense_minor <= t.total OR m.expense_count <= 1) AS is_rare
FROM m JOIN t USING (user_id, currency)
"""

FLAG_HIGH_AMOUNT_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}), base AS ({USER_BASELINE_SQL})
SELECT l.user_id, l.currency, l.raw_source, l.row_seq, l.transaction_id, -l.amount AS expense_minor,
       b.high_amount_threshold_minor AS threshold_minor
FROM ledger l JOIN base b USING (user_id, currency)
WHERE l.amount < 0 AND b.high_amount_threshold_minor > 0 AND -l.amount > b.high_amount_threshold_minor
"""

FLAG_RARE_MERCHANT_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}), prof AS ({MERCHANT_PROFILE_SQL})
SELECT l.user_id, l.currency, l.raw_source, l.row_seq, l.transaction_id, l.merchant_display
FROM ledger l JOIN prof p USING (user_id, currency, merchant_display)
WHERE l.amount < 0 AND p.is_rare
"""

FLAG_COUNTRY_SWITCH_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}),
c AS (
  SELECT *, lag(country) OVER w AS previous_country, lag(date) OVER w AS previous_date
  FROM ledger WHERE date IS NOT NULL AND country <> ''
  WINDOW w AS (PARTITION BY user_id, currency ORDER BY date, raw_source, row_seq))
SELECT user_id, currency, raw_source, row_seq, transaction_id, country, previous_country
FROM c
WHERE previous_country IS NOT NULL AND previous_country <> country
  AND epoch_us(date) - epoch_us(previous_date) <= CAST(172800000000 AS BIGINT)
"""

DETECT_ANOMALIES_SQL = f"""
WITH ledger AS ({CONFORMED_LEDGER_SQL}), base AS ({USER_BASELINE_SQL}), prof AS ({MERCHANT_PROFILE_SQL}),
c AS (
  SELECT *, lag(country) OVER w AS pc, lag(date) OVER w AS pd
  FROM ledger WHERE date IS NOT NULL AND country <> ''
  WINDOW w AS (PARTITION BY user_id, currency ORDER BY date, raw_source, row_seq)),
rows AS (
  SELECT * EXCLUDE (pc, pd),
         coalesce(pc IS NOT NULL AND pc <> country AND epoch_us(date) - epoch_us(pd) <= CAST(172800000000 AS BIGINT), false)
             AS sw
  FROM c
  UNION ALL
  SELECT *, false AS sw FROM ledger WHERE date IS NULL OR country = ''),
f AS (
  SELECT r.*, coalesce(r.amount < 0 AND b.high_amount_threshold_minor > 0 AND -r.amount > b.high_amount_threshold_minor,
                       false) AS hi,
         coalesce(r.amount < 0 AND p.is_rare, false) AS ra, b.high_amount_threshold_minor AS thr
  FROM rows r LEFT JOIN base b USING (user_id, currency) LEFT JOIN prof p USING (user_id, currency, merchant_display))
SELECT transaction_id, user_id, raw_source, row_seq, date, amount, currency, merchant_display, country,
       hi AS anomaly_high_amount, ra AS anomaly_rare_merchant, sw AS anomaly_country_switch,
       CAST(hi AS INTEGER) + CAST(ra AS INTEGER) + CAST(sw AS INTEGER) AS anomaly_score,
       hi OR ra OR sw AS is_anomaly,
       concat_ws(';', CASE WHEN hi THEN 'high_amount>' || thr END, CASE WHEN ra THEN 'rare_merchant' END,
                 CASE WHEN sw THEN 'country_switch' END) AS anomaly_reasons
FROM f
"""

ANOMALY_SUMMARY_SQL = f"""
WITH d AS ({DETECT_ANOMALIES_SQL}), base AS ({USER_BASELINE_SQL})
SELECT user_id, currency, count(*) AS total_rows, count(*) FILTER (WHERE is_anomaly) AS anomaly_rows,
       count(*) FILTER (WHERE anomaly_high_amount) AS high_amount_rows,
       count(*) FILTER (WHERE anomaly_rare_merchant) AS rare_merchant_rows,
       count(*) FILTER (WHERE anomaly_country_switch) AS country_switch_rows,
       any_value(b.avg_expense_minor) AS avg_expense_minor,
       any_value(b.high_amount_threshold_minor) AS high_amount_threshold_minor,
       any_value(b.expense_transactions) AS expense_transactions
FROM d JOIN base b USING (user_id, currency) GROUP BY user_id, currency
"""

FLAGGED_TRANSACTIONS_SQL = f"""
WITH d AS ({DETECT_ANOMALIES_SQL})
SELECT user_id, currency, raw_source, row_seq, transaction_id, date, merchant_display, country,
       list_transform(string_split(anomaly_reasons, ';'), lambda x: regexp_replace(x, '[<>].*$', '')) AS reasons,
       amount / 100.0 AS amount_major
FROM d WHERE is_anomaly
"""
