"""Savings-advice jobs over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import insights as ins
from ledgerspark.operators import localize as lz
from ledgerspark.operators import recurring as rc
from ledgerspark.plans.spending_jobs import conformed
from ledgerspark.session import new_run_dir, write_parquet_all
from ledgerspark.sources.tables import read_table

SCOPE = ["user_id", "currency"]


def _parts(ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    subs = ins.subscription_insights(rc.recurring_expenses(ledger))
    growth = ins.growth_insights(ins.category_growth(ledger))
    return subs, growth, ins.savings_recommendation(subs, growth)


def insights_of(ledger: DataFrame) -> DataFrame:
    """The ordered advice list of every scope of a conformed ledger."""
    subs, growth, summary = _parts(ledger)
    return ins.financial_insights(subs, growth, summary)


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Category spending in each scope's last month against the month before."""
    return ins.category_growth(conformed(spark, folder))


def growth_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Top three fast-growing categories per scope."""
    return ins.growth_insights(ins.category_growth(conformed(spark, folder)))


def subscription_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Top three recurring payments per scope."""
    return ins.subscription_insights(rc.recurring_expenses(conformed(spark, folder)))


def savings_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """One savings recommendation per scope with possible savings."""
    return _parts(conformed(spark, folder))[2]


def financial_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope's advice list."""
    return insights_of(conformed(spark, folder))


def insight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Insight counts and total potential saving per scope."""
    ledger = conformed(spark, folder)
    return ins.insight_totals(insights_of(ledger), ledger.select(*SCOPE).distinct())


def explain_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope's advice with its facts and a suggested action in the user's language.

    Recurring payments and category growth, which the advice and its facts share, are written once.
    """
    ledger = conformed(spark, folder)
    out = new_run_dir(spark, "explained_advice")
    write_parquet_all({f"{out}/recurring": rc.recurring_expenses(ledger), f"{out}/growth": ins.category_growth(ledger)})
    recurring, growth = spark.read.parquet(f"{out}/recurring"), spark.read.parquet(f"{out}/growth")
    subs, growing = ins.subscription_insights(recurring), ins.growth_insights(growth)
    insights = ins.financial_insights(subs, growing, ins.savings_recommendation(subs, growing))
    languages = read_table(spark, folder, "users").select("user_id", lz.user_language(F.col("language")).alias("language"))
    return lz.explain_insights(ins.with_facts(insights, recurring, growth), languages)
