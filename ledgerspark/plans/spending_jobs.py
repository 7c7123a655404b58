"""Spending, budget, currency, recurring-payment and anomaly jobs over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import anomalies as an
from ledgerspark.operators import budgets as bu
from ledgerspark.operators import fx
from ledgerspark.operators import ledger as lg
from ledgerspark.operators import recurring as rc
from ledgerspark.operators import spending as sp
from ledgerspark.session import ensure_utc, new_run_dir
from ledgerspark.sources.tables import read_table


def conformed(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed ledger of a folder; every analysis reads the ledger through it."""
    ensure_utc(spark)
    return lg.conform_ledger(read_table(spark, folder, "transactions"))


def conform_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ledger rows in one clean schema."""
    return conformed(spark, folder)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows without the ones that carry neither a date nor an amount."""
    ensure_utc(spark)
    return lg.drop_empty_rows(read_table(spark, folder, "transactions"))


def filter_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rows of currency RUB (any case) on account card_1."""
    return lg.filter_transactions(conformed(spark, folder), currency="rub", account="card_1")


def expense_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Expense rows with their absolute amount."""
    return lg.expense_rows(conformed(spark, folder))


def scope_values(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, currencies and base-currency candidates per user."""
    return lg.scope_values(conformed(spark, folder))


def preview_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """First 50 rows per user in file order."""
    return lg.preview_transactions(conformed(spark, folder))


def expenses_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Expense totals and shares per user, currency and category."""
    return sp.expenses_by_category(conformed(spark, folder))


def monthly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expense totals per user, currency and UTC month."""
    return sp.monthly_expenses(conformed(spark, folder))


def forecast_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's expected spending per scope, with the same forecast for every earlier month."""
    return sp.forecast_expenses(monthly_expenses(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Last three calendar months against the three before, per scope."""
    return sp.period_comparison(conformed(spark, folder), months=3)


def cashflow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Expense, income and balance per scope."""
    return sp.cashflow_totals(conformed(spark, folder))


def trailing_income(spark: SparkSession, folder: str) -> DataFrame:
    """Income over the three months up to each scope's latest dated row."""
    return sp.trailing_income(conformed(spark, folder), months=3)


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest merchants by expense per scope."""
    return sp.top_merchants(conformed(spark, folder), limit=10)


def parse_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Latest budget per scope key and category, in minor units."""
    ensure_utc(spark)
    return bu.parse_budgets(read_table(spark, folder, "budgets"))


def budget_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Spending against budget per scope and category."""
    budgets = bu.parse_budgets(read_table(spark, folder, "budgets"))
    return bu.budget_usage(conformed(spark, folder), budgets)


def budget_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Categories over a positive budget."""
    return bu.budget_overruns(budget_usage(spark, folder))


def validate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Effective exchange rates per base currency."""
    ensure_utc(spark)
    return fx.validate_rates(read_table(spark, folder, "fx_quotes"))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row converted to RUB."""
    return fx.convert_currency(conformed(spark, folder), validate_rates(spark, folder), base="RUB")


def convert_to_user_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row converted to its user's preferred base currency."""
    users = read_table(spark, folder, "users")
    return fx.convert_to_user_base(conformed(spark, folder), validate_rates(spark, folder), users)


def conversion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: how much of the ledger converts to RUB, and which currencies do not."""
    quotes = read_table(spark, folder, "fx_quotes")
    return fx.conversion_coverage(convert_currency(spark, folder), fx.validate_rates(quotes), quotes)


def consolidated_view(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that converted to RUB."""
    return fx.consolidated_view(convert_currency(spark, folder))


_BASE_SCOPE = ["user_id", "base_currency"]


def consolidated_expenses_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Converted expenses per user and category across currencies."""
    return sp.expenses_by_category(consolidated_view(spark, folder), keys=_BASE_SCOPE, amount_column="amount_base")


def consolidated_monthly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Converted expenses per user and UTC month across currencies."""
    return sp.monthly_expenses(consolidated_view(spark, folder), keys=_BASE_SCOPE, amount_column="amount_base")


def recurring_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Regular payments per scope."""
    return rc.recurring_expenses(conformed(spark, folder))


def user_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Expense count, average and high-amount threshold per scope."""
    return an.user_baseline(conformed(spark, folder))


def merchant_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant counts and spend shares per scope."""
    return an.merchant_profile(conformed(spark, folder))


def flag_high_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses above three times their scope's average."""
    return an.flag_high_amount(conformed(spark, folder))


def flag_rare_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses at rare merchants."""
    return an.flag_rare_merchant(conformed(spark, folder))


def flag_country_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose country switched within 48 hours."""
    return an.flag_country_switch(conformed(spark, folder))


def detect_anomalies_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its anomaly flags (lazy, not written)."""
    return an.detect_anomalies(conformed(spark, folder))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its anomaly flags; the flagged ledger is written and returned."""
    out = new_run_dir(spark, "flagged_ledger")
    an.detect_anomalies(conformed(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous row counts by rule per scope, with the baseline."""
    ledger = conformed(spark, folder)
    return an.anomaly_summary(an.detect_anomalies(ledger), an.user_baseline(ledger))


def flagged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Review queue of anomalous rows."""
    return an.flagged_transactions(detect_anomalies_view(spark, folder))


def consolidated_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Last three calendar months against the three before, on amounts converted to each user's base.

    Rows without a rate are left out, as in the other consolidated views.
    """
    users = read_table(spark, folder, "users")
    converted = fx.convert_to_user_base(conformed(spark, folder), validate_rates(spark, folder), users)
    return sp.period_comparison(
        fx.consolidated_view(converted), months=3, keys=_BASE_SCOPE, amount_column="amount_base"
    )


def cashflow_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Expense, income and balance per user, currency and account ('' for rows without one)."""
    return sp.cashflow_totals(conformed(spark, folder), keys=["user_id", "currency", "account"])


def monthly_category_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expense totals per user, currency, category and UTC month."""
    return sp.monthly_category_expenses(conformed(spark, folder))


def detect_anomalies_vs_last_year(
    spark: SparkSession, folder: str, baseline_year: int = 2024, judged_year: int = 2025
) -> DataFrame:
    """The judged year's rows with anomaly flags, measured against each scope's spending of the baseline year."""
    ledger = conformed(spark, folder)
    year = F.year("date")
    return an.detect_anomalies(
        ledger.where(year == judged_year), baseline_ledger=ledger.where(year == baseline_year)
    )


def ledger_in_base_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in each user's base currency, without the rows that have no rate."""
    return fx.in_base_currency(convert_to_user_base(spark, folder))


def consolidated_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly flags on amounts in each user's base currency; the flagged ledger is written and returned."""
    out = new_run_dir(spark, "consolidated_flagged_ledger")
    flagged = an.detect_anomalies(ledger_in_base_currency(spark, folder), carry=("source_currency",))
    names = {"amount": "amount_base", "currency": "base_currency"}
    columns = []
    for c in flagged.columns:
        if c == "amount":
            columns.append(F.col("source_currency").alias("currency"))
        if c != "source_currency":
            columns.append(F.col(c).alias(names.get(c, c)))
    flagged.select(*columns).write.parquet(out)
    return spark.read.parquet(out)


def budget_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and budgets per user and category: in each currency, and consolidated in the base currency."""
    budgets = bu.parse_budgets(read_table(spark, folder, "budgets"))

    def view(name: str, ledger: DataFrame) -> DataFrame:
        return bu.spending_and_budgets(ledger, budgets).select(
            "user_id", F.lit(name).alias("view"), "currency", "category", "expense_minor", "share_percent",
            "budget_minor", "usage_percent", "is_over_budget", "remaining_minor",
        )

    return view("source", conformed(spark, folder)).unionByName(view("base", ledger_in_base_currency(spark, folder)))
