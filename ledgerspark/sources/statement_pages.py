"""Ledger rows from the text of PDF bank statement pages.

A document's pages are one stream of lines. A line that opens with a date, a time and an operation code
is the heading of a record: bank category, amount and balance follow. The lines below it, on this page or
the next, say where the money went.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import utrim

# Lines with these texts belong to the page, not to a record.
PAGE_TEXTS = [
    "Выписка по платёжному счёту", "ДАТА ОПЕРАЦИИ (МСК)", "Описание операции", "Сумма в валюте операции",
    "Продолжение на следующей странице", "Дата обработки", "Действителен до", "Для проверки", "Страница",
    "1. Зайдите", "2. Нажмите", "3. Получите",
]
# Where a record's text turns from the merchant to the kind of operation.
OPERATIONS = ["Операция по карте", "Операция по счету"]
# Kinds of operation that bring money in.
INCOMING = ["Перевод на карту", "Перевод от", "Возврат покупки", "Пополнение", "Поступление"]

_HEADING = r"^\d\d\.\d\d\.\d{4} \d\d:\d\d \d+ "
_MONEY = r"\+?\d+(?: \d{3})*,\d\d(?!\d)"


def _contains_any(text: Column, phrases: list[str]) -> Column:
    return reduce(Column.__or__, (F.contains(text, F.lit(p)) for p in phrases))


def parse_statement_pages(pages: DataFrame) -> DataFrame:
    """One row per record with an amount: date, signed amount, merchant, description and bank category.

    A date that doesn't exist is null. Records are numbered per document in the order of its pages.
    """
    in_order = Window.partitionBy("doc_path").orderBy("page_no", "line_no")
    lines = (
        pages.dropDuplicates(["doc_path", "page_no"])
        .select("doc_path", "user_id", "page_no", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", utrim(F.regexp_replace("line", r"[\s\u00A0]+", " ")))
        .where((F.col("line") != "") & ~_contains_any(F.col("line"), PAGE_TEXTS))
        .withColumn("heading", F.concat("line", F.lit(" ")).rlike(_HEADING))
        .withColumn("record", F.count_if("heading").over(in_order))
        .where("record > 0")
    )
    below = F.when(~F.col("heading"), F.struct("page_no", "line_no", "line"))
    records = lines.groupBy("doc_path", "user_id", "record").agg(
        F.max(F.when(F.col("heading"), F.col("line"))).alias("heading"),
        F.array_join(F.transform(F.sort_array(F.collect_list(below)), lambda x: x["line"]), " ").alias("text"),
    )

    words = F.split("heading", " ", 4)
    read = (
        records.withColumns({"at": F.concat_ws(" ", words[0], words[1]), "money": F.coalesce(F.get(words, 3), F.lit(""))})
        .withColumn("amount_text", F.get(F.regexp_extract_all("money", F.lit(_MONEY), F.lit(0)), 0))
        .where("amount_text is not null")
        .withColumn("text", F.regexp_replace("text", r"^\d\d\.\d\d\.\d{4} ", ""))
        .withColumn("turn", F.regexp_instr("text", F.lit("|".join(map(re.escape, OPERATIONS)))))
    )
    turn = F.col("turn")
    merchant = utrim(F.when(turn > 0, F.substring(F.col("text"), F.lit(1), turn - 1)).otherwise(F.col("text")))
    description = F.when(turn > 0, F.substring(F.col("text"), turn, F.length("text"))).otherwise("")
    minor = F.regexp_replace("amount_text", r"\D", "").try_cast("bigint")
    incoming = F.startswith("amount_text", F.lit("+")) | _contains_any(description, INCOMING)
    number = F.row_number().over(Window.partitionBy("doc_path").orderBy("record"))
    file_name = F.element_at(F.split("doc_path", "/"), -1)
    return read.select(
        "user_id",
        "doc_path",
        F.concat(file_name, F.lit(":"), number.cast("string")).alias("transaction_id"),
        file_name.alias("raw_source"),
        number.cast("bigint").alias("row_seq"),
        F.try_to_timestamp("at", F.lit("dd.MM.yyyy HH:mm")).alias("date"),
        F.when(incoming, minor).otherwise(-minor).alias("amount"),
        F.lit("RUB").alias("currency"),
        F.when(merchant != "", merchant).otherwise("Unknown").alias("merchant"),
        description.alias("description"),
        utrim(F.split_part("money", "amount_text", F.lit(1))).alias("bank_category"),
    )
