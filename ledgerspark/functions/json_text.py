"""JSON texts: strict validity, and one canonical text for equal values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A string, a number, or a run of anything else. Possessive, so that long strings need no deep stack.
_TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
_NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def accept_repeated_keys(spark: SparkSession) -> None:
    """An object that repeats a key is valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed_json(text: Column) -> Column:
    """The JSON value of a text, or null unless the whole text is one value.

    Spark's parser stops after the first value. Text after it breaks at least one
    of two enclosing values, an array or an object, so both must parse.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def _exact_number(token: Column) -> Column:
    """A number as its sign, digits without outer zeros, and power of ten: 100, 1e2 and 100.0 are all '1e2'."""
    sign, whole, fraction, exponent = (F.regexp_extract(token, _NUMBER, i) for i in range(1, 5))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    power = F.coalesce(exponent.try_cast("decimal(30,0)"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(short)
    return F.when(short == "", F.lit("0")).otherwise(F.concat(sign, short, F.lit("e"), power.cast("string")))


def canonical_json(text: Column) -> Column:
    """One text for all spellings of a valid JSON value: sorted keys, no white space, exact numbers.

    Numbers become strings marked 'n' before parsing, so that none is rounded;
    other strings are marked 's'.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    marked = F.transform(
        tokens,
        lambda t: F.when(F.startswith(t, F.lit('"')), F.concat(F.lit('"s'), F.substr(t, F.lit(2))))
        .when(t.rlike("^-?[0-9]"), F.concat(F.lit('"n'), _exact_number(t), F.lit('"')))
        .otherwise(t),
    )
    return F.to_json(F.try_parse_json(F.array_join(marked, "")))
