"""Parsing of statement cells and typed-in amounts, as native column expressions.

Amounts follow Russian, European and US conventions: the decimal mark is
inferred per cell, thousands separators are dropped, parentheses negate.
Dates accept ISO, dotted day-first and slashed styles; invalid calendar dates
give null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import utrim

_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"
_WIDE = "decimal(38,12)"


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def _last_pos(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in s, 0 when absent."""
    r = F.instr(F.reverse(s), ch)
    return F.when(r > 0, F.length(s) - r + 1).otherwise(F.lit(0))


def with_amount_parts(df: DataFrame, text_col: str, out: str = "amount_parts") -> DataFrame:
    """Add struct column ``out`` = (number, has_decimals, blank) parsed from money text.

    ``number`` is the signed decimal value (null when the cell is blank or not
    a number); ``has_decimals`` tells whether a decimal mark remained.
    Steps: map U+2212 to '-', drop a '.' right after a letter (as in 'руб.'),
    note parentheses, keep only digits , . and -; more than one '-' is not a
    number; with both marks the rightmost is decimal; a single kind is decimal
    only once with one or two characters after it; parentheses negate.

    Each step is its own projection over the previous step's columns, so the
    generated code stays small and every intermediate is computed once.
    """
    t = utrim(F.col(text_col))
    s0 = F.regexp_replace(F.replace(t, F.lit("−"), F.lit("-")), r"(?<=\p{L})\.", "")
    a = df.select(
        "*",
        (t.isNull() | (t == "")).alias("_ap_blank"),
        (F.contains(s0, F.lit("(")) & F.contains(s0, F.lit(")"))).alias("_ap_paren"),
        F.regexp_replace(s0, r"[^0-9,.\-]", "").alias("_ap_s"),
    )
    s = F.col("_ap_s")
    b = a.select(
        "*",
        _count(s, ",").alias("_ap_nc"),
        _count(s, ".").alias("_ap_nd"),
        _count(s, "-").alias("_ap_nm"),
        (F.length(s) - F.instr(s, ",")).alias("_ap_after_c"),
        (F.length(s) - F.instr(s, ".")).alias("_ap_after_d"),
        (_last_pos(s, ",") > _last_pos(s, ".")).alias("_ap_comma_last"),
    )
    nc, nd = F.col("_ap_nc"), F.col("_ap_nd")
    comma_dec = (nc == 1) & F.col("_ap_after_c").between(1, 2)
    dot_dec = (nd == 1) & F.col("_ap_after_d").between(1, 2)
    both = (nc > 0) & (nd > 0)
    cleaned = (
        F.when(both & F.col("_ap_comma_last"), F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(both, F.replace(s, F.lit(","), F.lit("")))
        .when(nc > 0, F.when(comma_dec, F.replace(s, F.lit(","), F.lit("."))).otherwise(F.replace(s, F.lit(","), F.lit(""))))
        .when(nd > 0, F.when(dot_dec, s).otherwise(F.replace(s, F.lit("."), F.lit(""))))
        .otherwise(s)
    )
    c = b.select(
        "*",
        cleaned.alias("_ap_cleaned"),
        (both | ((nd == 0) & comma_dec) | ((nc == 0) & dot_dec)).alias("_ap_has_dec"),
    )
    cl = F.col("_ap_cleaned")
    d = c.select(
        "*",
        F.when(F.col("_ap_paren") & ~F.startswith(cl, F.lit("-")), F.concat(F.lit("-"), cl)).otherwise(cl).alias("_ap_signed"),
    )
    signed = F.col("_ap_signed")
    ok = (~F.col("_ap_blank")) & (F.col("_ap_nm") <= 1) & signed.rlike(_NUMBER)
    e = d.select(
        "*",
        F.struct(
            F.when(ok, signed.try_cast(_WIDE)).alias("number"),
            F.when(~F.col("_ap_blank"), F.col("_ap_has_dec")).alias("has_decimals"),
            F.col("_ap_blank").alias("blank"),
        ).alias(out),
    )
    return e.drop(*[c for c in e.columns if c.startswith("_ap_")])


def parsed_amount_minor(parts: Column, mode: Column) -> Column:
    """Minor units from ``amount_parts``: decimals x100 half-up in every mode;
    plain integers x100 in 'major' mode and unchanged in 'minor' mode."""
    number = parts["number"]
    scaled = F.when(parts["has_decimals"] | (mode == "major"), number * 100).otherwise(number)
    return F.round(scaled, 0).try_cast("bigint")


def budget_minor(text: Column) -> Column:
    """Typed major amount to minor units; blank or unreadable text gives 0.

    Spaces and NBSP are removed and ',' becomes '.', so '1 234,56' is 123456
    and '1,234.56' (two dots) is 0. Rounded half away from zero.
    """
    t = F.replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \u00A0]", ""), F.lit(","), F.lit("."))
    ok = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(ok, t.try_cast("decimal(38,10)"))
    minor = F.round(value * 100, 0).try_cast("bigint")
    return F.coalesce(minor, F.lit(0).cast("bigint"))


# One pattern for every accepted style: a date with '-', '.' or '/' separators,
# an optional time after ' ' or 'T', and an optional zone (ISO form only).
_DATE = (
    r"^(\d{1,4})([-./])(\d{1,2})\2(\d{1,4})"
    r"(?:[ T](\d{2}):(\d{2})(?::([0-5]\d)(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def with_statement_date(df: DataFrame, text_col: str, out: str = "parsed_date") -> DataFrame:
    """Add ``out``: the UTC instant of a statement date cell, or null.

    Tried in order, first real calendar date wins: yyyy-MM-dd, dd.MM.yyyy,
    MM/dd/yyyy, dd/MM/yyyy; each optionally with ' ' or 'T' and HH:mm[:ss[.f]],
    and the ISO form with 'Z' or a +-HH:mm offset. No offset means UTC. The
    cell is matched once (one projection extracts the parts, the next builds
    the instant); the styles only differ in how the parts are read.
    """
    t = utrim(F.col(text_col))
    a = df.select("*", t.alias("_pd_t"))
    tt = F.col("_pd_t")
    b = a.select("*", tt.rlike(_DATE).alias("_pd_ok"), *[F.regexp_extract(tt, _DATE, i).alias(f"_pd_{i}") for i in range(1, 10)])

    def g(i: int) -> Column:
        return F.col(f"_pd_{i}")

    a1, sep, b1, c1 = g(1), g(2), g(3), g(4)
    hour = F.when(g(5) != "", g(5).cast("int")).otherwise(F.lit(0))
    minute = F.when(g(6) != "", g(6).cast("int")).otherwise(F.lit(0))
    sec_txt = F.when(g(7) != "", g(7)).otherwise(F.lit("0"))
    frac = F.when(g(8) != "", F.substring(F.concat(g(8), F.lit("000000")), 1, 7)).otherwise(F.lit(""))
    seconds = F.concat(sec_txt, frac).try_cast("decimal(8,6)")
    zone_txt = g(9)
    zone = F.when((zone_txt == "") | (zone_txt == "Z"), F.lit("UTC")).otherwise(zone_txt)

    def make(y: Column, m: Column, d: Column, z: Column) -> Column:
        return F.try_make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), hour, minute, seconds, z)

    long_year_first = F.length(a1) == 4
    long_year_last = (F.length(c1) == 4) & (F.length(a1) <= 2) & (zone_txt == "")
    iso = F.when((sep == "-") & long_year_first & (F.length(c1) <= 2), make(a1, b1, c1, zone))
    dotted = F.when((sep == ".") & long_year_last, make(c1, b1, a1, F.lit("UTC")))
    month_first = F.when((sep == "/") & long_year_last, make(c1, a1, b1, F.lit("UTC")))
    day_first = F.when((sep == "/") & long_year_last, make(c1, b1, a1, F.lit("UTC")))
    c = b.select("*", F.when(F.col("_pd_ok"), F.coalesce(iso, dotted, month_first, day_first)).alias(out))
    return c.drop(*[x for x in c.columns if x.startswith("_pd_")])
