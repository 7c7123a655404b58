"""Russian or English text for insight, anomaly and diagnostic rows, per user's language.

Messages are looked up in small literal maps (a broadcastable expression,
not a join), and money is written as '1234.50 RUB'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import utrim

LANGUAGES = ("ru", "en")
DEFAULT_LANGUAGE = "ru"

# Message templates per language and key; {subject} and {money} are filled in.
MESSAGES = {
    "ru": {
        "subscription_detected.title": "Регулярный платёж",
        "subscription_detected.message": "Платёж «{subject}» повторяется: {money} за списание",
        "category_growth.title": "Рост расходов",
        "category_growth.message": "Расходы на «{subject}» выросли за месяц на {money}",
        "savings_recommendation.title": "Можно сэкономить",
        "savings_recommendation.message": "Отказ от подписок и сдерживание роста расходов сэкономит до {money}",
        "reason.high_amount": "Крупная сумма",
        "reason.rare_merchant": "Редкий получатель",
        "reason.country_switch": "Смена страны",
        "anomaly.message": "Подозрительная операция на {money}: {subject}",
        "subscription_detected.facts": "«{subject}»: {money} за платёж, платежей {count}, в среднем каждые {days} дн.",
        "subscription_detected.action": "Проверьте, нужна ли эта подписка, и отмените лишнюю",
        "category_growth.facts": "«{subject}»: {current} за месяц против {previous} месяцем раньше, рост {percent}%",
        "category_growth.action": "Посмотрите крупные покупки в этой категории и задайте для неё бюджет",
        "savings_recommendation.facts": "Подписки и рост расходов вместе: {detected}, можно сэкономить до {money}",
        "savings_recommendation.action": "Начните с самой дорогой подписки из списка",
        "diagnostic.missing_rates.title": "Нет курса валюты",
        "diagnostic.missing_rates.message": "Операции в {subject} не пересчитаны в {money}: курс не задан",
        "diagnostic.invalid_rates.title": "Неверный курс",
        "diagnostic.invalid_rates.message": "Курсы {subject} к {money} введены с ошибкой и не применяются",
    },
    "en": {
        "subscription_detected.title": "Recurring payment",
        "subscription_detected.message": "Payment to {subject} repeats: {money} per charge",
        "category_growth.title": "Spending growth",
        "category_growth.message": "Spending on {subject} grew by {money} in a month",
        "savings_recommendation.title": "Possible savings",
        "savings_recommendation.message": "Dropping subscriptions and holding back growth could save up to {money}",
        "reason.high_amount": "High amount",
        "reason.rare_merchant": "Rare merchant",
        "reason.country_switch": "Country switch",
        "anomaly.message": "Suspicious payment of {money}: {subject}",
        "subscription_detected.facts": "{subject}: {money} per payment, {count} payments, every {days} days on average",
        "subscription_detected.action": "Check whether you still use this subscription, and cancel it if not",
        "category_growth.facts": "{subject}: {current} in a month against {previous} the month before, up {percent}%",
        "category_growth.action": "Look at the large purchases in this category and set a budget for it",
        "savings_recommendation.facts": "Subscriptions and growth together: {detected}; you could save up to {money}",
        "savings_recommendation.action": "Start with the most expensive subscription on the list",
        "diagnostic.missing_rates.title": "Missing exchange rate",
        "diagnostic.missing_rates.message": "Rows in {subject} were not converted to {money}: no rate is set",
        "diagnostic.invalid_rates.title": "Invalid exchange rate",
        "diagnostic.invalid_rates.message": "Rates of {subject} to {money} were entered wrongly and are not used",
    },
}


def user_language(c: Column) -> Column:
    """'ru' or 'en' from a stored language value; anything else means 'ru'."""
    v = F.lower(utrim(c))
    return F.when(v.isin(*LANGUAGES), v).otherwise(F.lit(DEFAULT_LANGUAGE))


def _catalogue() -> Column:
    pairs = []
    for lang, entries in MESSAGES.items():
        for key, text in entries.items():
            pairs += [F.lit(f"{lang}:{key}"), F.lit(text)]
    return F.create_map(*pairs)


def tr(lang: Column, key: Column) -> Column:
    """Text of ``key`` in ``lang``; an unknown key returns the key itself."""
    return F.coalesce(F.try_element_at(_catalogue(), F.concat(lang, F.lit(":"), key)), key)


def money_text(minor: Column, currency: Column) -> Column:
    """'1234.50 RUB' from minor units and a currency code."""
    major = F.bround(minor.cast("double") / 100.0, 2)
    return F.format_string("%.2f %s", major, currency)


def _fill(template: Column, subject: Column, money: Column) -> Column:
    t = F.replace(template, F.lit("{subject}"), F.coalesce(subject, F.lit("")))
    return F.replace(t, F.lit("{money}"), money)


def localize_insights(insights: DataFrame, languages: DataFrame) -> DataFrame:
    """Title and message of every insight row in its user's language."""
    j = insights.join(languages, "user_id", "left").withColumn("language", F.coalesce("language", F.lit(DEFAULT_LANGUAGE)))
    money = money_text(F.col("potential_save_minor"), F.col("currency"))
    return j.select(
        "user_id", "currency", F.lit("insight").alias("kind"), F.col("position").cast("bigint").alias("ref"),
        "language", F.col("code"),
        tr(F.col("language"), F.concat(F.col("code"), F.lit(".title"))).alias("title"),
        _fill(tr(F.col("language"), F.concat(F.col("code"), F.lit(".message"))), F.col("subject"), money).alias("message"),
    )


def localize_flagged(flagged: DataFrame, languages: DataFrame) -> DataFrame:
    """Translated reasons and a message for every row of the review queue."""
    j = flagged.join(languages, "user_id", "left").withColumn("language", F.coalesce("language", F.lit(DEFAULT_LANGUAGE)))
    lang = F.col("language")
    reasons = F.array_join(F.transform("reasons", lambda r: tr(lang, F.concat(F.lit("reason."), r))), ", ")
    minor = F.round(F.abs(F.col("amount_major")) * 100, 0).cast("bigint")
    return j.select(
        "user_id", "currency", F.lit("anomaly").alias("kind"), F.col("row_seq").cast("bigint").alias("ref"),
        "language", F.lit("anomaly").alias("code"),
        reasons.alias("title"),
        _fill(tr(lang, F.lit("anomaly.message")), F.col("merchant_display"), money_text(minor, F.col("currency"))).alias("message"),
    )


def localize_diagnostics(coverage: DataFrame, languages: DataFrame) -> DataFrame:
    """Conversion diagnostics (currencies without a rate, invalid rates) in each user's language.

    ``coverage`` has the columns of the conversion coverage report; a row is
    produced per user and kind of problem found.
    """
    j = coverage.join(languages, "user_id", "left").withColumn("language", F.coalesce("language", F.lit(DEFAULT_LANGUAGE)))
    lang = F.col("language")
    kinds = F.array(
        F.struct(F.lit("missing_rates").alias("k"), F.col("missing_currencies").alias("codes")),
        F.struct(F.lit("invalid_rates").alias("k"), F.col("invalid_currencies").alias("codes")),
    )
    rows = j.select("user_id", "base_currency", "language", F.posexplode(kinds).alias("ref", "d")).where(
        F.size(F.col("d.codes")) > 0
    )
    key = F.concat(F.lit("diagnostic."), F.col("d.k"))
    return rows.select(
        "user_id", F.col("base_currency").alias("currency"), F.lit("diagnostic").alias("kind"),
        F.col("ref").cast("bigint").alias("ref"), "language", F.col("d.k").alias("code"),
        tr(lang, F.concat(key, F.lit(".title"))).alias("title"),
        _fill(tr(lang, F.concat(key, F.lit(".message"))), F.array_join(F.col("d.codes"), ", "), F.col("base_currency")).alias(
            "message"
        ),
    )


def explain_insights(explained: DataFrame, languages: DataFrame) -> DataFrame:
    """Each piece of advice with a message of its facts and a suggested action, in its user's language."""
    j = explained.join(languages, "user_id", "left").withColumn("language", F.coalesce("language", F.lit(DEFAULT_LANGUAGE)))

    def text(part: str) -> Column:
        return tr(F.col("language"), F.concat(F.col("code"), F.lit(part)))

    facts = {
        "money": money_text(F.col("potential_save_minor"), F.col("currency")),
        "count": F.col("occurrences").cast("string"),
        "days": F.format_string("%.1f", "avg_interval_days"),
        "percent": F.format_string("%.1f", "growth_percent"),
        "current": money_text(F.col("current_minor"), F.col("currency")),
        "previous": money_text(F.col("previous_minor"), F.col("currency")),
        "detected": money_text(F.col("detected_minor"), F.col("currency")),
        "subject": F.col("subject"),
    }
    message = text(".facts")
    for name, value in facts.items():
        message = F.replace(message, F.lit("{" + name + "}"), F.coalesce(value, F.lit("")))
    return j.select(*explained.columns, "language", message.alias("message"), text(".action").alias("action"))
