"""Match keys, spellings and first-match categorisation against a plain Python version."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.text import match_key, to_cyrillic, to_latin
from ledgerspark.sources.tables import read_table

LATIN = dict(zip("абвгдеёзийклмнопрстуфыэ", "abvgdeeziyklmnoprstufye"))
LATIN.update({"ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "sch", "ю": "yu", "я": "ya", "ъ": "", "ь": ""})
GROUPS = [("sch", "щ"), ("sh", "ш"), ("ch", "ч"), ("zh", "ж"), ("kh", "х"), ("ts", "ц"), ("yu", "ю"), ("ya", "я"), ("yo", "ё")]
SINGLE = dict(zip("abcdefghijklmnopqrstuvwyz", "абкдефгхийклмнопкрстуввйз"))
SINGLE["x"] = "кс"


def py_key(s):
    s = (s or "").lower().replace("ё", "е")
    return re.sub(r"[\W_]+", " ", s).strip()


def py_latin(k):
    return py_key("".join(LATIN.get(c, c) for c in k))


def py_cyrillic(k):
    out, i = [], 0
    while i < len(k):
        for src, dst in GROUPS:
            if k.startswith(src, i):
                out.append(dst)
                i += len(src)
                break
        else:
            out.append(SINGLE.get(k[i], k[i]))
            i += 1
    return py_key("".join(out))


def py_variants(s):
    k = py_key(s)
    return {v for v in (k, py_latin(k), py_cyrillic(k)) if v}


def test_match_key_examples(spark):
    df = spark.createDataFrame([("  КОЛОСОК №12 ",), ("VETER*TAXI RIDE",), ("a_b",), ("!!",), (None,)], "m string")
    got = [r.k for r in df.select(match_key(F.col("m")).alias("k")).collect()]
    assert got == ["колосок 12", "veter taxi ride", "a b", "", ""]


def test_spellings(spark):
    df = spark.createDataFrame([("Пятёрочка",), ("tsh",)], "m string").select(match_key(F.col("m")).alias("k"))
    got = [(r.l, r.c) for r in df.select(to_latin(F.col("k")).alias("l"), to_cyrillic(F.col("k")).alias("c")).collect()]
    assert got == [("pyaterochka", "пятерочка"), ("tsh", "цх")]


@pytest.mark.parametrize("table_dir", ["odd", "small"])
def test_spellings_match_python_on_all_merchants(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    m = read_table(spark, folder, "transactions").select("merchant").distinct().where("merchant is not null")
    k = m.select("merchant", match_key(F.col("merchant")).alias("k"))
    rows = k.select("merchant", "k", to_latin(F.col("k")).alias("l"), to_cyrillic(F.col("k")).alias("c")).collect()
    for r in rows:
        key = py_key(r.merchant)
        assert (r.k, r.l, r.c) == (key, py_latin(key), py_cyrillic(key)), r.merchant


def _py_rules(rule_rows, builtin_rows):
    out = []
    for r in sorted(rule_rows, key=lambda r: r.position):
        out.append((r.user_id, r.pattern, r.category, r.field, r.match_type, r.direction, "user"))
    for r in sorted(builtin_rows, key=lambda r: r.position):
        out.append((None, r.pattern, r.category, r.field, r.match_type, r.direction, "builtin"))
    return out


def _py_categorize(row, rules):
    merchant, description = row.merchant or "", row.description or ""
    for user, pattern, category, field, mtype, direction, source in rules:
        if user is not None and user != row.user_id:
            continue
        if direction == "income" and not (row.amount is not None and row.amount > 0):
            continue
        if direction == "expense" and not (row.amount is not None and row.amount < 0):
            continue
        text = merchant if field == "merchant" else description if field == "description" else f"{merchant} {description}"
        tv, pv = py_variants(text), py_variants(pattern)
        if any((t == p) if mtype == "exact" else (p in t) for t in tv for p in pv):
            return category, source
    return "uncategorized", "none"
