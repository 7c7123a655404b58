"""Uploaded statement files: format detection, decoding and splitting into text cells.

Opening a file (trying encodings, splitting quoted delimited text, reading an
OOXML workbook) needs per-file logic, so it runs in one ``mapInPandas`` pass on
the executors: each task decodes its own files and emits one profile row per
file plus one row per data row. Everything after that (binding headers,
parsing amounts and dates, generating ids, reporting) is native Spark.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import spread

# Encodings tried in order; the first that decodes the whole content wins.
ENCODINGS = ("utf-8-sig", "utf-8", "cp1251", "latin1")
# Candidate delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "\t", "|")
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm", ".xls")

DECODED_SCHEMA = (
    "path string, user_id string, row_no bigint, format string, encoding string, empty boolean, "
    "header_line string, delimiter string, readable boolean, header array<string>, cells array<string>"
)

_LINE_BREAK = re.compile(r"\r\n|\r|\n")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def detect_format(path: str, content: bytes) -> str:
    """'pdf', 'workbook' or 'csv', from the name's suffix or the first bytes."""
    lower = path.lower()
    if lower.endswith(".pdf") or content.startswith(b"%PDF"):
        return "pdf"
    if lower.endswith(WORKBOOK_SUFFIXES) or content.startswith(b"PK"):
        return "workbook"
    return "csv"


def decode_text(content: bytes) -> tuple[str, str]:
    """(encoding, text) for the first encoding that decodes the whole content."""
    for enc in ENCODINGS:
        try:
            return enc, content.decode(enc)
        except UnicodeDecodeError:
            continue
    return "latin1", content.decode("latin1")


def header_line(text: str) -> str | None:
    """First line holding a non-white-space character, without its line ending."""
    for line in _LINE_BREAK.split(text):
        if line.strip():
            return line
    return None


def sniff_delimiter(header: str) -> str:
    """The candidate delimiter occurring most often outside double quotes (',' if none)."""
    counts = dict.fromkeys(DELIMITERS, 0)
    quoted = False
    for ch in header:
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(DELIMITERS, key=lambda d: (counts[d], -DELIMITERS.index(d)))
    return best if counts[best] > 0 else ","


def split_records(text: str, delimiter: str) -> list[list[str]]:
    """Delimited records: quotes at a cell's start enclose delimiters and line breaks,
    a doubled quote inside is one quote; lines of white space alone are skipped."""
    csv.field_size_limit(2**31 - 1)
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            taken.append(line)
            yield line

    records = []
    for cells in csv.reader(lines(), delimiter=delimiter):
        if any(line.strip() for line in taken):
            records.append(cells)
        taken.clear()
    return records


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+", ref or "")
    if not letters:
        return -1
    idx = 0
    for ch in letters.group(0).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _number_text(v: str) -> str:
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d == d.to_integral_value():
        return str(int(d))
    return repr(float(v))


def read_workbook(content: bytes) -> list[list[str]] | None:
    """Rows of the first worksheet as text cells, padded to the widest row.

    None if the workbook is damaged in any way, so that no file can fail the job for the others.
    """
    try:
        return _worksheet_rows(content)
    except Exception:
        return None


def _worksheet_rows(content: bytes) -> list[list[str]]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        if first is not None:
            rid = first.get(_REL_NS)
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    sheet = target.lstrip("/") if target.startswith("/") else "xl/" + target
    root = ElementTree.fromstring(zf.read(sheet))
    rows: list[list[str]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str] = {}
        pos = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            col = _column_index(ref) if ref else pos
            pos = col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = ""
            elif kind == "s":
                k = int(v.text)
                text = shared[k] if 0 <= k < len(shared) else ""
            elif kind == "n":
                text = _number_text(v.text)
            elif kind == "b":
                text = "TRUE" if v.text.strip() == "1" else "FALSE"
            else:
                text = v.text
            values[col] = text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i, "") for i in range(width)])
    if not rows:
        return []
    widest = max(len(r) for r in rows)
    return [r + [""] * (widest - len(r)) for r in rows]


def _decode_one(path: str, user_id: str, content: bytes | None) -> list[dict]:
    content = bytes(content or b"")
    fmt = detect_format(path, content)
    base = {
        "path": path, "user_id": user_id, "format": fmt, "encoding": None, "empty": len(content) == 0,
        "header_line": None, "delimiter": None, "readable": True, "header": None, "cells": None,
    }
    data: list[list[str]] = []
    header: list[str] | None = None
    if fmt == "csv":
        enc, text = decode_text(content)
        base["encoding"] = enc
        line = header_line(text)
        base["header_line"] = line
        if line is None:
            base["readable"] = False
        else:
            delim = sniff_delimiter(line)
            base["delimiter"] = delim
            records = split_records(text, delim)
            if records:
                header, data = records[0], records[1:]
    elif fmt == "workbook":
        rows = read_workbook(content)
        if rows is None:
            base["readable"] = False
        elif rows:
            header = rows[0]
            data = [r for r in rows[1:] if any(cell != "" for cell in r)]
    else:
        base["readable"] = False
    out = [dict(base, row_no=0)]
    for i, cells in enumerate(data, start=1):
        out.append(dict(base, row_no=i, header=header, cells=cells))
    return out


#: Decoded rows leave a task when it holds so many, after the file that reached it.
ROWS_AT_ONCE = 5000


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split(" ")[0] for c in DECODED_SCHEMA.split(", ")]
    for batch in batches:
        out: list[dict] = []
        for path, user_id, content in zip(batch["path"], batch["user_id"], batch["content"]):
            out.extend(_decode_one(path, user_id, content))
            if len(out) >= ROWS_AT_ONCE:
                yield pd.DataFrame(out, columns=cols)
                out = []
        if out:
            yield pd.DataFrame(out, columns=cols)


def decode_statement_files(files: DataFrame) -> DataFrame:
    """One row per file (row_no 0: its profile) and one row per data row (row_no >= 1).

    Zero-byte files are included: the input is the file table itself, not a
    directory listing that would skip them. The decoder is shipped to the
    executors by value, so they need no installed copy of this package. When
    the scan yields fewer partitions than there are cores (a few large
    Parquet row groups of small files), files are spread over the cores first.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    selected = spread(files.select("path", "user_id", "content"))
    return selected.mapInPandas(_decode_batches, DECODED_SCHEMA)


def profile_statement_files(decoded: DataFrame) -> DataFrame:
    """Per file: format, encoding (csv only), empty flag, header line and delimiter."""
    return decoded.where(F.col("row_no") == 0).select(
        "path", "user_id", "format", "encoding", "empty", F.col("header_line").alias("header"), "delimiter"
    )


def read_csv_statements(decoded: DataFrame) -> DataFrame:
    """Data rows of delimited files: header cells and row cells, in file order."""
    return decoded.where((F.col("row_no") > 0) & (F.col("format") == "csv")).select(
        "path", "user_id", "row_no", "header", "cells"
    )


def read_workbook_statements(decoded: DataFrame) -> DataFrame:
    """Data rows of the first sheet of workbook files."""
    return decoded.where((F.col("row_no") > 0) & (F.col("format") == "workbook")).select(
        "path", "user_id", "row_no", "header", "cells"
    )
