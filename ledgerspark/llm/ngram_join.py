"""Near-duplicate texts: an exact Jaccard join of word-shingle sets over a dealt-out prefix tree.

Shingles are ordered by their numbers, the same way for all texts, so the ordered sets form one
prefix tree. It is cut by number ranges, and each text leaves one key per range: its path through
that range. A set of n shingles is cut into more ranges than the shingles in which a similar set
can differ, so two similar sets agree on a whole range and meet there; a passage that many texts
share seldom fills a range alone. Sets of up to ``SMALL_SET`` shingles leave their first shingles
as keys instead (prefix filter).

Of the texts that meet, each is first compared with the first one and with the next one in a random
order. Links among these join nearly all copies, and only texts that are still in different
components are compared with each other. A
parity sketch gives a lower bound of the difference of two sets and discards dissimilar pairs
inside the join; what remains is counted exactly in a prefix tree of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import broadcast_if_small, lists, map_rows, stored
from ledgerspark.llm.components import components
from ledgerspark.llm.prefix_tree import similar
from ledgerspark.llm.shingles import SHINGLE_WORDS, mix, shingle_sets

SIMILAR_PERCENT = 80
SMALL_SET = 64


def range_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The numbers of the tree ranges in which a text with this ordered set can meet a similar one."""
    n, least = len(own), -(-len(own) * percent // 100)
    span = 0.45 * (100 + percent) / (100 - percent)
    found = []
    if n and least <= SMALL_SET:
        found.append(mix(own[: n - least + 1]))
    if n > SMALL_SET:
        for bits in range(ceil(log2(max(least, SMALL_SET + 1) / span)), ceil(log2(n / span)) + 1):
            part = own >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            found.append(mix(np.add.reduceat(own, starts) + np.uint64(bits)))
    return np.concatenate(found) if found else own


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles fell into cell i. Large sets have one or two cells per
    shingle, small ones, of which there are more, twice as many."""
    cells = max(64, (1 + (len(own) <= 512)) << (max(1, len(own)) - 1).bit_length())
    odd = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def _profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = list(shingle_sets(batch.column("text").to_pylist(), words))
        node = np.array([mix(s.sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(node.view(np.int64), mask=np.array([not len(s) for s in sets], bool)),
                lists([parity_sketch(s) for s in sets]),
                lists([range_keys(s, percent) for s in sets]),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "sketch", "ranges"],
        )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(
        texts, convert, f"doc_id {kind}, text_key long, n_shingles long, node long, sketch array<long>, ranges array<long>"
    )


def _can_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of the rows ``a`` and ``b`` leave room for a similar pair."""
    n_a, n_b, a, b = (F.col(x) for x in ("a.n_shingles", "b.n_shingles", "a.sketch", "b.sketch"))

    def folded(x: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(
            F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        ).otherwise(x)

    apart = F.aggregate(
        F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, x: s + x
    )
    sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return F.when(sizes, apart * (100 + percent) <= (n_a + n_b) * (100 - percent)).otherwise(False)


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar, counted in full."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.join(sets.select("node", "text_key"), "node"), "wanted_texts")

    def number(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = list(shingle_sets(batch.column("text").to_pylist(), words))
        yield pa.RecordBatch.from_arrays([batch.column("node"), lists(own)], names=["node", "own"])

    found = texts.join(broadcast_if_small(wanted), "text_key").select("text_key", "node", "text")
    full = map_rows(found.dropDuplicates(["node"]).select("node", "text"), number, "node long, own array<long>")
    full = stored(full, "wanted_sets")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(x).to_numpy() for x in ("a", "b"))
            left, right = batch.column("left"), batch.column("right")
            starts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else []
            keep: list[int] = []
            for lo, hi in zip(starts, [*starts[1:], len(a)]):
                members = [right[i].values.to_numpy().view(np.uint64) for i in range(lo, hi)]
                keep += [lo + i for i in similar(left[int(lo)].values.to_numpy().view(np.uint64), members, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    both = pairs.join(full.select(F.col("node").alias("b"), F.col("own").alias("right")), "b").join(
        full.select(F.col("node").alias("a"), F.col("own").alias("left")), "a"
    )
    return both.sortWithinPartitions("a").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def similar_texts(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group the texts of ``documents`` (``doc_id``, ``text``) by word-shingle similarity.

    Two texts are linked when the Jaccard similarity of their sets of distinct ``words``-word
    shingles is at least ``percent``. Returns one row per input row: ``doc_id``, ``text_key`` (a
    hash of the text), ``n_shingles``, ``component`` (a number shared by all texts that links
    connect) and ``component_id`` (their smallest ``doc_id``).

    A text without words, or null, has no shingles, is linked with nothing, and has its own
    ``doc_id`` and a null ``component``. Repeated rows and repeated ids each keep their row; a null
    ``doc_id`` is ignored when the smallest is taken. Other columns are not read, and an empty table
    gives an empty result.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = stored(_profiles(texts, words, percent), "shingle_profiles")
    sets = stored(
        profiles.where("node is not null")
        .groupBy("node")
        .agg(F.min_by(F.struct("text_key", "n_shingles", "sketch"), "text_key").alias("x"))
        .select("node", "x.*"),
        "shingle_sets",
    )

    same_place = Window.partitionBy("place")
    place = profiles.select(F.explode("ranges").alias("place"), "node")
    first, last = F.min("node").over(same_place), F.max("node").over(same_place)
    following = F.lead("node").over(same_place.orderBy(F.xxhash64(F.col("place") % 8, "node")))
    met = stored(
        place.select("place", "node", first.alias("first"), last.alias("last"))
        .where("first <> last")
        .select("place", "node", "first")
        .distinct(),
        "shared_ranges",
    )

    def candidates(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("node").alias(x), "n_shingles", "sketch").alias(x) for x in ("a", "b"))
        return pairs.join(b, "b").join(a, "a").where(_can_be_similar(percent)).select(F.col("a"), F.col("b"))

    pairs = (
        met.withColumn("following", following)
        .select("node", F.explode(F.array("first", "following")).alias("other"))
        .where("node <> other")
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )
    links = stored(_verified(stored(candidates(pairs), "first_pairs"), sets, texts, words, percent), "first_links")
    joined = components(links, "first_components")

    apart = (
        met.where("node <> first")
        .join(joined, "node", "left")
        .select("place", "node", F.coalesce("component", "node").alias("component"))
        .withColumns({"low": F.min("component").over(same_place), "high": F.max("component").over(same_place)})
        .where("low <> high")
        .select("place", "node", "component")
        .join(sets.select("node", "n_shingles", "sketch"), "node")
    )
    apart = stored(apart, "still_apart")
    rest = (
        apart.alias("a")
        .join(
            apart.alias("b"),
            (F.col("a.place") == F.col("b.place"))
            & (F.col("a.component") < F.col("b.component"))
            & _can_be_similar(percent),
        )
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    more = stored(_verified(stored(rest, "other_pairs"), sets, texts, words, percent), "other_links")
    joined = components(joined.union(more), "components")

    rows = profiles.select("doc_id", "text_key", "n_shingles", "node").join(joined, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node")).drop("node")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest ``doc_id`` stays.

    All columns are kept. Rows without words stay, and of repeated rows one does.
    """
    texts = similar_texts(documents, words, percent).where("component is not null")
    texts = texts.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    texts = stored(texts, "grouped_texts")
    chosen = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")).alias("x")
    chosen = texts.groupBy("component").agg(chosen).select("component", F.col("x.doc_id").alias("d"), F.col("x.text_key").alias("t"))
    stays = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))
    # Only what has to go or occurs several times is looked up, so most texts need not be shuffled.
    known = texts.join(chosen, "component").select(F.col("doc_id").alias("_d"), F.col("text_key").alias("_t"), "copies", stays.alias("stays"))
    known = broadcast_if_small(stored(known.where("copies > 1 or not stays"), "repeated_texts"))
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = documents.select(row, "doc_id", F.xxhash64("text").alias("text_key"))
    rows = rows.join(known, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("text_key") == F.col("_t")), "left")
    repeated = Window.partitionBy("doc_id", "text_key").orderBy(F.lit(1))
    once = rows.where("stays").withColumn("copy", F.row_number().over(repeated)).where("copy = 1")
    return rows.where("stays is null").select("row.*").union(once.select("row.*"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the smallest id of its group of near-duplicates."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_texts(documents).select("doc_id", "n_shingles", "component_id")
