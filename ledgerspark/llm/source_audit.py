"""Find how the sources of a language differ: which are far apart, and by which terms.

Each task points at the terms of its texts in the Arrow buffers and sorts the pointers by multikey
quicksort. Equal terms then stand together, so one pass over the runs gives how often every source has
a term and in how many documents. Spark adds the runs of all tasks up. Shares of terms are smoothed and
held as whole numbers, so that every run of the job gives the same distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored
from ledgerspark.llm.sorted_words import lower_case, map_texts, sort_words, text_bytes, word_pointers, words_at

#: A language's terms are those in so many of its documents.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no share is zero.
SMOOTHING = 5
#: Shares are whole parts of this.
WHOLE = 1_000_000_000
#: So many over-represented terms are listed for each source.
TOP_TERMS = 50

_PAIRS_AT_ONCE = 1 << 20


def _count_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    raw, bounds = text_bytes(batch.column("text"))
    raw = lower_case(raw)
    starts, ends = word_pointers((raw >= 0x80) | ((raw >= 0x61) & (raw <= 0x7A)), bounds)
    order, runs = sort_words(raw, starts, ends)
    if not len(order):
        return
    lang, source = (pc.dictionary_encode(batch.column(x)) for x in ("lang", "source"))
    groups, group = np.unique(
        lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy(), return_inverse=True
    )
    text = (np.searchsorted(bounds, starts, "right") - 1)[order]
    here, times = np.unique(runs * batch.num_rows + text, return_counts=True)
    run, text = np.divmod(here, batch.num_rows)
    both = run * len(groups) + group[text]
    turn = np.argsort(both, kind="stable")
    both, times = both[turn], times[turn]
    first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
    run, owner = np.divmod(both[first], len(groups))
    example = order[np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))]
    lang_at, source_at = np.divmod(groups[owner], len(source.dictionary))
    yield pa.RecordBatch.from_arrays(
        [
            lang.dictionary.take(pa.array(lang_at)),
            source.dictionary.take(pa.array(source_at)),
            words_at(raw, starts[example], ends[example]).take(pa.array(run)),
            pa.array(np.add.reduceat(times, first)),
            pa.array(np.diff(np.append(first, len(both)))),
        ],
        names=["lang", "source", "term", "n", "documents"],
    )


def source_terms(documents: DataFrame) -> DataFrame:
    """How often each source has each term: ``lang``, ``source``, ``term``, ``n`` and the number of ``documents``.

    Terms are runs of letters: a-z (A-Z count as these) and all characters beyond ASCII. A null ``text``,
    ``lang`` or ``source`` counts as empty. Every row is a document. Other columns are not read, and an
    empty table gives an empty result.
    """
    counts = map_texts(_plain(documents), _count_runs, "lang string, source string, term string, n long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _plain(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, rounded down to parts of ``WHOLE``, plus one; exact beyond 64 bits."""
    part = ((count + SMOOTHING).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")).alias("part")
    whole = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.call_function("div", part, whole) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between all sources of a language over the terms of each batch."""
    for batch in batches:
        lang = pc.dictionary_encode(batch.column("lang"))
        for number, name in enumerate(lang.dictionary):
            rows = batch.filter(pc.equal(lang.indices, number))
            none = rows.column("none")[0].values.to_numpy()
            step = max(1, _PAIRS_AT_ONCE // len(none))
            for at in range(0, rows.num_rows, step):
                part = rows.slice(at, step)
                shares = np.repeat(none[:, None], part.num_rows, axis=1)
                held = part.column("shares").flatten()
                term = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("shares")).to_numpy())
                shares[held.field("place").to_numpy(), term] = held.field("share").to_numpy()
                for place, own in enumerate(shares):
                    apart = np.abs(shares - own).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name.as_py()] * len(none)),
                            pa.array(np.full(len(none), place, np.int32)),
                            pa.array(np.arange(len(none), dtype=np.int32)),
                            pa.array(apart),
                        ],
                        names=["lang", "place", "other", "value"],
                    )


def audit_sources(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Distances between the sources of every language, and the terms that mark each source.

    A language's terms are those in at least ``least_documents`` of its documents. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then by item):

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of the differences
      between the two sources' shares over all terms (0 if there are none); all pairs are listed.
    * part ``term``: ``item`` is a term of the source with a larger share there than in the whole
      language, ``value`` the difference; up to ``top_terms`` are listed.

    Sources without terms take part with smoothed shares. Odd rows are treated as in ``source_terms``.
    """
    terms = (
        source_terms(documents)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    terms = stored(terms, "language_terms")
    held = terms.select("lang", "term", F.col("n").alias("everywhere"), F.inline("held"))
    sums = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = (
        _plain(documents).select("lang", "source").distinct()
        .join(sums, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select(
            "lang",
            "source",
            (F.row_number().over(by_source) - 1).alias("place"),
            F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
            "lang_total",
        )
    )
    groups = stored(groups, "language_sources")

    shares = stored(
        held.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            "place",
            _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("everywhere"), F.col("lang_total"), F.col("terms")).alias("usual"),
        ),
        "term_shares",
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = (
        shares.where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - usual").alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top_terms)
    )

    none = groups.where("terms > 0").withColumn("share", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")))
    none = none.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("none"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("shares"))
    apart = (
        by_term.join(none.select("lang", F.col("none.share").alias("none")), "lang")
        .select("lang", "shares", "none")
        .mapInArrow(_distances, "lang string, place int, other int, value long")
        .groupBy("lang", "place", "other")
        .agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source", "place")
        .join(others, "lang")
        .where("place <> other")
        .join(apart, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(best))
    )
    return pairs.union(marks)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents are apart in each language, and the terms that mark them."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
