"""Text cleaning and matching keys, written as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (NBSP and the other space characters included) plus the
# ASCII separator controls that Python's str.strip() also removes.
_SPACES = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))


def utrim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(_SPACES))


def clean_text(c: Column) -> Column:
    """Trimmed text with null as ''."""
    return F.coalesce(utrim(c), F.lit(""))


def clean_code(c: Column) -> Column:
    """Trimmed, upper-cased code (currency, country) with null as ''."""
    return F.upper(clean_text(c))


def is_blank(c: Column) -> Column:
    """True for null and for text that is empty after trimming."""
    return F.coalesce(utrim(c) == "", F.lit(True))


def match_key(c: Column) -> Column:
    """Case- and punctuation-free key: lower-case, ё as е, runs of non letters/digits as one space.

    '_' counts as punctuation. Null gives ''.
    """
    lowered = F.replace(F.lower(F.coalesce(c, F.lit(""))), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "))


# Cyrillic to Latin spelling. Letters with a multi-letter spelling are replaced
# first; the rest are one-to-one and go through translate.
_RU_TO_LAT_MULTI = [
    ("щ", "sch"), ("ж", "zh"), ("х", "kh"), ("ц", "ts"), ("ч", "ch"),
    ("ш", "sh"), ("ю", "yu"), ("я", "ya"),
]
# One-to-one letters: а б в г д е ё з и й к л м н о п р с т у ф ы э, and ъ ь dropped.
_RU_SINGLE_FROM = "абвгдеёзийклмнопрстуфыэъь"
_RU_SINGLE_TO = "abvgdeeziyklmnoprstufye"

# Latin to Cyrillic. Letter groups are read left to right before single
# letters; because no group starts inside another one's tail except through
# 'ts' and 'sch', replacing in this order gives the left-to-right reading.
_LAT_TO_RU_GROUPS = [
    ("ts", "ц"), ("sch", "щ"), ("sh", "ш"), ("ch", "ч"), ("zh", "ж"),
    ("kh", "х"), ("yu", "ю"), ("ya", "я"), ("yo", "ё"), ("x", "кс"),
]
# Single letters a-z except x: c and q give к, j and y give й, w gives в, h gives х.
_LAT_SINGLE_FROM = "abcdefghijklmnopqrstuvwyz"
_LAT_SINGLE_TO = "абкдефгхийклмнопкрстуввйз"


def _replace_all(c: Column, pairs: list[tuple[str, str]]) -> Column:
    for src, dst in pairs:
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c


def to_latin(key: Column) -> Column:
    """Latin spelling of a match key, itself passed through match_key."""
    c = _replace_all(key, _RU_TO_LAT_MULTI)
    return match_key(F.translate(c, _RU_SINGLE_FROM, _RU_SINGLE_TO))


def to_cyrillic(key: Column) -> Column:
    """Cyrillic spelling of a match key, itself passed through match_key."""
    c = _replace_all(key, _LAT_TO_RU_GROUPS)
    return match_key(F.translate(c, _LAT_SINGLE_FROM, _LAT_SINGLE_TO))


def with_text_variants(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    """Add up to three spellings as columns ``<prefix>0..2``: key, Latin, Cyrillic.

    An empty spelling is null, so it never matches anything. Each step is a
    projection over the previous step's columns, so the key is computed once
    per text rather than once per use.
    """
    k, lat, cyr = f"{prefix}_key", f"{prefix}_lat", f"{prefix}_cyr"
    a = df.select("*", match_key(text).alias(k))
    b = a.select("*", to_latin(F.col(k)).alias(lat), to_cyrillic(F.col(k)).alias(cyr))
    c = b.select(
        "*",
        *[F.when(F.col(v) != "", F.col(v)).alias(f"{prefix}{i}") for i, v in enumerate([k, lat, cyr])],
    )
    return c.drop(k, lat, cyr)
