"""One bad value or file must not fail a job for the others. All input here is made up, some deliberately corrupted."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import with_statement_date
from ledgerspark.sources.statement_pages import parse_statement_pages
from ledgerspark.sources.statements import decode_statement_files, read_workbook, split_records

_SHEET = (
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row><c t="{kind}"><v>{value}</v></c></row></sheetData></worksheet>'
)


def _workbook(kind: str, value: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", _SHEET.format(kind=kind, value=value))
    return out.getvalue()


def test_damaged_workbooks_leave_other_files_intact(spark):
    whole = _workbook("str", "date")
    at = whole.index(b"sheet1.xml") + len(b"sheet1.xml") + 5
    damaged = whole[:at] + bytes(x ^ 0xFF for x in whole[at : at + 20]) + whole[at + 20 :]
    assert read_workbook(whole) == [["date"]]
    assert read_workbook(damaged) is None and read_workbook(_workbook("s", "no number")) is None
    rows = [("a.xlsx", "u", bytearray(damaged)), ("b.csv", "u", bytearray(b"date,amount\n2024-01-01,5\n")), ("c.xlsx", "u", None)]
    files = spark.createDataFrame(rows, "path string, user_id string, content binary")
    decoded = decode_statement_files(files).where("row_no > 0").select("path", "cells").collect()
    assert [(r.path, r.cells) for r in decoded] == [("b.csv", ["2024-01-01", "5"])]


def test_lines_of_white_space_are_skipped():
    text = 'a\tb\r\n\t\t\r\n \n"x ""y""\n\tz"\t1\n\n""\n'
    assert split_records(text, "\t") == [["a", "b"], ['x "y"\n\tz', "1"], [""]]


@pytest.mark.parametrize(("text", "valid"), [("2024-01-02 12:30:59", True), ("2024-01-02 12:30:60", False), ("2024-01-02 1:30", False)])
def test_times_must_exist(spark, text, valid):
    row = with_statement_date(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert (row.parsed_date is not None) == valid


def test_impossible_dates_and_long_records_on_statement_pages(spark):
    page = "31.02.2024  10:15 1 Shops 5,00 1 000,00\n" + "\n".join(f"line{i}" for i in range(300))
    pages = spark.createDataFrame([("d/x.pdf", "u", 1, page)], "doc_path string, user_id string, page_no int, text string")
    row = parse_statement_pages(pages).first()
    assert (row.date, row.amount, row.bank_category) == (None, -500, "Shops") and row.merchant.endswith("line299")
