"""Statement decoding, header binding, cell parsing and the import report on made-up files."""

from __future__ import annotations

import io
import zipfile

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import budget_minor, parsed_amount_minor, with_amount_parts, with_statement_date
from ledgerspark.operators import ingest as ig
from ledgerspark.sources import statements as st
from ledgerspark.sources.statement_pages import parse_statement_pages


def test_split_records_quotes_and_blank_lines():
    text = 'a;b\r\n\r\n  \n"x;1";"multi\nline"\n"say ""hi""";\n'
    assert st.split_records(text, ";") == [["a", "b"], ["x;1", "multi\nline"], ['say "hi"', ""]]


def test_sniff_delimiter_ties_and_quotes():
    assert st.sniff_delimiter("a;b,c") == ";"
    assert st.sniff_delimiter('"a;b";c|d|e') == "|"
    assert st.sniff_delimiter("abc") == ","


def test_encoding_order():
    assert st.decode_text("дата".encode("utf-8"))[0] == "utf-8-sig"
    assert st.decode_text("дата".encode("cp1251"))[0] == "cp1251"
    assert st.decode_text(b"\x98abc")[0] == "latin1"


def _xlsx(rows: list[list[str]]) -> bytes:
    """A minimal workbook with inline strings, built for the test."""
    cells = []
    for i, row in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' if not v.lstrip("-").isdigit()
            else f'<c r="{chr(65 + j)}{i}"><v>{v}</v></c>'
            for j, v in enumerate(row) if v != ""
        )
        cells.append(f'<row r="{i}">{cs}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(cells) + "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_read_workbook_pads_to_widest_row():
    rows = st.read_workbook(_xlsx([["date", "amount", "merchant"], ["2024-01-02", "-2350", ""], ["", "", ""],
                                   ["2024-01-03", "100", "Shop"]]))
    assert rows[0] == ["date", "amount", "merchant"]
    assert rows[1] == ["2024-01-02", "-2350", ""]
    assert rows[-1] == ["2024-01-03", "100", "Shop"]
    assert st.read_workbook(b"PK not a zip") is None


@pytest.fixture(scope="module")
def imported(spark):
    # Made-up statement files covering the dialects and the broken cases.
    files = [
        ("in/u1/a.csv", "u1", "id;Дата операции;Сумма операции;Валюта;Магазин\n;01.02.2026;-1 234,56;руб;Пятёрочка\n"
         "X;02.02.2026;(12.50);usd;Магнит\n;;;;\n;03.02.2026;5-;RUB;Bad\n;31.02.2026;-1,00;RUB;Bad2\n".encode("cp1251")),
        ("in/u1/b.csv", "u1", "﻿date,amount,currency,merchant,description\n2024-01-05,-2350,,Shop,x\n"
         "2024-01-06,-450,EUR,Cafe,y\n2024-01-07,120000,RUB,Employer,salary\n".encode("utf-8")),
        ("in/u2/c.csv", "u2", b"merchant,description\nShop,x\n"),
        ("in/u2/d.csv", "u2", b""),
        ("in/u2/e.pdf", "u2", b"%PDF-1.4 junk"),
        ("in/u2/f.xlsx", "u2", _xlsx([["Transaction Date", "date", "Amount"], ["x", "2024-03-01", "-12.5"]])),
    ]
    df = spark.createDataFrame(
        [(p, u, len(c), c) for p, u, c in files], "path string, user_id string, length bigint, content binary"
    )
    decoded = st.decode_statement_files(df).cache()
    rows = decoded.where("row_no > 0").select("path", "user_id", "row_no", "format", "header", "cells")
    bound = ig.bind_cells(rows)
    units = ig.infer_amount_unit(bound)
    typed = ig.typed_rows(bound, units)
    report = ig.import_report(decoded.where("row_no = 0"), df, typed, units)
    return dict(decoded=decoded, rows=rows, bound=bound, units=units, report=report,
                ledger=ig.imported_rows(typed, report))


def test_report_statuses(imported):
    got = {r.path: (r.status, r.rows_total, r.rows_kept, r.invalid_dates, r.invalid_amounts, r.amount_mode)
           for r in imported["report"].collect()}
    assert got["in/u1/a.csv"] == ("ok", 5, 4, 1, 1, "major")
    assert got["in/u1/b.csv"] == ("ok", 3, 3, 0, 0, "minor")
    assert got["in/u2/c.csv"][0] == "missing_columns"
    assert got["in/u2/d.csv"][0] == "empty"
    assert got["in/u2/e.pdf"][0] == "unparsable"
    assert got["in/u2/f.xlsx"][0] == "ok"


def test_imported_rows(imported):
    got = rows_of(imported["ledger"], "path", "row_seq", "transaction_id", "amount", "currency")
    assert got == [
        ("in/u1/a.csv", 1, "a.csv:1", -123456, "RUB"),
        ("in/u1/a.csv", 2, "X", -1250, "USD"),
        ("in/u1/a.csv", 4, "a.csv:3", None, "RUB"),
        ("in/u1/a.csv", 5, "a.csv:4", -100, "RUB"),
        ("in/u1/b.csv", 1, "b.csv:1", -2350, "RUB"),
        ("in/u1/b.csv", 2, "b.csv:2", -450, "EUR"),
        ("in/u1/b.csv", 3, "b.csv:3", 120000, "RUB"),
        ("in/u2/f.xlsx", 1, "f.xlsx:1", -1250, "RUB"),
    ]


def test_map_columns_priority_and_rightmost(imported):
    got = rows_of(ig.map_columns(imported["rows"]).where("path = 'in/u2/f.xlsx'"), "target", "source_index")
    assert got == [("amount", 2), ("date", 1)]


@pytest.mark.parametrize(
    "text, major, minor",
    [("1.234,56", 123456, 123456), ("1,234.56", 123456, 123456), ("(12.50)", -1250, -1250), ("$5.5", 550, 550),
     ("1,000.005", 100001, 100001), ("--5", None, None), ("5-", None, None), ("abc", None, None),
     ("1,234", 123400, 1234), ("1 234,56 руб.", 123456, 123456), ("−5,00", -500, -500), ("  ", None, None)],
)
def test_amount_text(spark, text, major, minor):
    df = with_amount_parts(spark.createDataFrame([(text,)], "t string"), "t", "p")
    r = df.select(parsed_amount_minor(F.col("p"), F.lit("major")).alias("a"),
                  parsed_amount_minor(F.col("p"), F.lit("minor")).alias("b")).collect()[0]
    assert (r.a, r.b) == (major, minor)


def test_dates_and_budget_amounts(spark):
    df = spark.createDataFrame([("01/02/2024",), ("15/03/2024",), ("31.02.2024",), ("n/a",), ("2024-13-01",),
                                ("20240101",), ("2024-03-05T10:00:00+03:00",)], "t string")
    got = [r.d for r in with_statement_date(df, "t", "d").select(F.col("d").cast("string").alias("d")).collect()]
    assert got == ["2024-01-02 00:00:00", "2024-03-15 00:00:00", None, None, None, None, "2024-03-05 07:00:00"]
    b = spark.createDataFrame([("123.45",), ("1 234,56",), ("",), ("1,234.56",), ("-500",)], "t string")
    assert [r.v for r in b.select(budget_minor(F.col("t")).alias("v")).collect()] == [12345, 123456, 0, 0, -50000]


def test_unit_inference_threshold(spark):
    def mode(values):
        rows = spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "path string, row_no int, amount_text string")
        bound = rows.withColumn("has_amount", F.lit(True))
        return ig.infer_amount_unit(bound).collect()[0].mode

    assert mode(["101", "102", "103"] + ["100"] * 7) == "minor"
    assert mode(["101", "102"] + ["100"] * 8) == "major"


def test_pdf_pages(spark):
    # Made-up statement page text; the second record crosses a page.
    page1 = ("Выписка по платёжному счёту\n01.03.2024 10:15 123456 Супермаркеты 1 250,50 10 000,00\n"
             "01.03.2024 КОЛОСОК MOSKVA RUS. Операция по карте ****1234\n"
             "02.03.2024 09:00 654321 Перевод на карту +500,00 10 500,00\nСтраница 1 из 2")
    page2 = "Продолжение на следующей странице\nINCOMING TRANSFER . Перевод от клиента банка\nДата обработки 03.03.2024"
    pages = spark.createDataFrame([("d/v.pdf", "u1", 1, page1), ("d/v.pdf", "u1", 2, page2), ("d/v.pdf", "u1", 2, page2)],
                                  "doc_path string, user_id string, page_no int, text string")
    got = rows_of(parse_statement_pages(pages), "row_seq", "amount", "merchant", "bank_category")
    assert got == [(1, -125050, "КОЛОСОК MOSKVA RUS.", "Супермаркеты"),
                   (2, 50000, "INCOMING TRANSFER . Перевод от клиента банка", "Перевод на карту")]
