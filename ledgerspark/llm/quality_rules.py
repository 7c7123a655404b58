"""Quality rules for documents, weighed by how often their host's documents fail.

Everything here is a Spark expression: a document's figures come from array functions over its
words, and hosts are judged by grouped counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import broadcast_if_small, stored
from ledgerspark.llm.shrinkage import prior_documents

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Limits of the further rules, in percent.
MOST_SYMBOLS_PERCENT = 10
MOST_CAPITALS_PERCENT = 50
MOST_REPEATED_LINES_PERCENT = 30
#: Above this expected share of failing documents, a host isn't trusted.
MOST_HOST_FAILURES = 0.05


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of words which occurs at least twice."""

    def covered(windows: Column) -> Column:
        def positions(ordered: Column) -> Column:
            twin = F.filter(
                F.sequence(F.lit(0), F.size(ordered) - 1),
                lambda i: F.coalesce(F.get(ordered, i - 1)["window"] == F.get(ordered, i)["window"], F.lit(False))
                | F.coalesce(F.get(ordered, i + 1)["window"] == F.get(ordered, i)["window"], F.lit(False)),
            )
            return F.sort_array(F.transform(twin, lambda i: F.get(ordered, i)["at"]))

        def length(starts: Column) -> Column:
            steps = F.transform(
                starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
            )
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), _with(_with(ordered, positions), length)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(F.size(words) > WINDOW_WORDS, _with(windows, covered)).otherwise(0)


def text_figures(text: Column) -> Column:
    """Counts that the rules need, as a struct. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    return _with(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), count)


def _judged(rows: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``host_failure_rate`` and ``kept`` to rows of ``source`` and ``figures``."""
    x = F.col("figures")
    base_failed = (x.n_words < LEAST_WORDS) | (x.n_repeat_words * 100 > x.n_words * MOST_REPEATED_PERCENT)
    doubtful = (
        (x.n_symbols * 100 > x.n_words * MOST_SYMBOLS_PERCENT)
        | (x.n_capitals * 100 > x.word_chars * MOST_CAPITALS_PERCENT)
        | (x.n_dup_lines * 100 > x.n_lines * MOST_REPEATED_LINES_PERCENT)
    )
    rows = rows.withColumns({"base_failed": base_failed, "doubtful": doubtful})
    hosts = stored(
        rows.groupBy("source").agg(
            F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("doubtful")).alias("failures")
        ),
        "host_failures",
    )
    # A beta prior with the mean of all documents, as strong as hosts are alike.
    failures, n = hosts.agg(F.sum("failures"), F.sum("n")).first()
    weight = prior_documents(hosts.select("n", F.col("failures").alias("total"), F.col("failures").alias("squares")))
    mean = failures / n if n else 0.0
    expected = (F.col("failures") + weight * mean) / (F.col("n") + weight)
    hosts = broadcast_if_small(hosts.select(F.col("source").alias("host"), expected.alias("host_failure_rate")))
    return (
        rows.join(hosts, F.col("source").eqNullSafe(F.col("host")))
        .drop("host")
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("doubtful") & (F.col("host_failure_rate") > MOST_HOST_FAILURES)))
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Apply the rules to every whole text; one result row per document.

    A document fails the base rules with under ``LEAST_WORDS`` words or when over
    ``MOST_REPEATED_PERCENT`` of its words lie in repeated windows of ``WINDOW_WORDS`` words. Further
    rules find many symbols, capitals or repeated lines. The share of failing documents of each
    ``source`` is shrunk towards that of all documents, with a beta prior whose strength follows from how much
    sources differ beyond chance. A document that
    only fails a further rule is an exception on a trusted host and stays; elsewhere it goes.
    Documents that fail no rule always stay.

    Null and empty texts have figures of 0 and fail; a null ``source`` is a host of its own; repeated
    rows each keep their row. Other columns are not read, and an empty table gives an empty result.
    """
    rows = stored(documents.select("doc_id", "source", text_figures(F.col("text")).alias("figures")), "quality_figures")
    return _judged(rows).select("doc_id", "figures.*", "base_failed", "kept", "source", "host_failure_rate")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that ``judge_documents`` keeps."""
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = stored(documents.select(row, "source", text_figures(F.col("text")).alias("figures")), "quality_documents")
    return _judged(rows).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
