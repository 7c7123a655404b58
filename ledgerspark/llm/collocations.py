"""Mine phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

A text is cut into pieces at punctuation and line ends. Every place of a piece leaves its longest gram:
an edge that joins the phrase of its first words to that of its last words, or, near the piece's end, the
shorter phrase that is left. Once equal edges are added up, a shorter phrase occurs as often as the edges
leave its node plus the pieces that end with it, so all counts come from one pass over the texts.
Runs of edges with nothing entering or leaving between them are compacted into paths. What lies inside a
path always occurs within a longer phrase, so only paths' ends need to be looked up and judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored
from ledgerspark.llm.sorted_words import lower_case, map_texts, sort_words, text_bytes, word_pointers, words_at

#: Rarer phrases are no candidates.
LEAST_COUNT = 10
#: A phrase goes if a longer one has at least this share of its occurrences.
WITHIN_PERCENT = 50
#: So many phrases of each language are returned.
TOP_PHRASES = 2000

#: So many texts show which words and pairs are common. This steers how work is dealt out and how much room
#: it takes, not what is counted.
SAMPLE_TEXTS = 2000
#: So many common words are known by a short number.
SHORT_NUMBERS = 1 << 16
#: The edges of a very common pair go to so many tasks.
SPREAD = 256
#: A task names a word once, for as long as it remembers up to so many.
REMEMBERED = 500_000

_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_ENDS & ~np.isin(np.arange(256), list(b" \t"))


def _edges(batch: pa.RecordBatch, short: np.ndarray, named: set[int]) -> Iterator[pa.RecordBatch]:
    """The longest gram of at most three words at every place, counted within the batch.

    Words and languages are given by number. Rows with a ``name`` say what the number ``w1`` stands for,
    unless it is in ``named``, the numbers that the task has named lately. A number is a word's hash or, for
    those in ``short``, its place there, which takes less room.
    """
    raw, bounds = text_bytes(batch.column("text"))
    raw = lower_case(raw)
    starts, ends = word_pointers(_WORD[raw], bounds)
    if not len(starts):
        return
    order, runs = sort_words(raw, starts, ends)
    word = np.empty(len(order), np.int64)
    word[order] = runs + 1
    example = order[np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))]
    text = np.searchsorted(bounds, starts, "right") - 1
    piece = text + np.concatenate(([0], np.cumsum(_ENDS[raw])))[starts]
    lang = pc.dictionary_encode(batch.column("lang"))
    owner = lang.indices.to_numpy().astype(np.int64)[text]

    def following(k: int) -> np.ndarray:
        """The word ``k`` places on, or 0 beyond the piece."""
        out = np.zeros(len(word), np.int64)
        if len(word) > k:
            out[:-k] = np.where(piece[k:] == piece[:-k], word[k:], 0)
        return out

    many = len(example) + 1
    # Two numbers hold language and words, since one could overflow.
    front, front_of = np.unique(owner * many + word, return_inverse=True)
    back, back_of = np.unique(following(1) * many + following(2), return_inverse=True)
    both, times = np.unique(front_of * len(back) + back_of, return_counts=True)
    front_of, back_of = np.divmod(both, len(back))
    (owner, one), (two, three) = np.divmod(front[front_of], many), np.divmod(back[back_of], many)

    def rows(columns: list[np.ndarray], names: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), names], names=["lang", "w1", "w2", "w3", "n", "name"])

    names = pa.concat_arrays([words_at(raw, starts[example], ends[example]), lang.dictionary.cast(pa.string())])
    numbers = np.maximum(pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False), 1).view(np.int64)
    if len(short):
        turn = np.argsort(short)
        place = np.minimum(np.searchsorted(short, numbers, sorter=turn), len(short) - 1)
        numbers = np.where(short[turn[place]] == numbers, turn[place] + 1, numbers)
    known, langs = np.concatenate(([0], numbers[: len(example)])), numbers[len(example) :]
    yield rows([langs[owner], known[one], known[two], known[three], times], pa.nulls(len(times), pa.string()))
    if len(named) > REMEMBERED:
        named.clear()
    new = np.flatnonzero([x not in named for x in numbers.tolist()])
    named.update(numbers[new].tolist())
    none = np.zeros(len(new), np.int64)
    yield rows([none, numbers[new], none, none, none], names.take(pa.array(new)))


def _with_edges(texts: DataFrame, short: np.ndarray) -> DataFrame:
    named: set[int] = set()
    return map_texts(texts, lambda x: _edges(x, short, named), "lang long, w1 long, w2 long, w3 long, n long, name string")


def _common_words(edges: DataFrame) -> np.ndarray:
    """The hashes of the most common words, these first."""
    words = edges.where("name is null").groupBy("w1").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "w1")
    return np.array([r.w1 for r in words.limit(SHORT_NUMBERS).collect()], np.int64)


def _common_nodes(edges: DataFrame) -> list[int]:
    """Hashes of the nodes that leave over a thousandth of these edges, of which there are under a thousand."""
    nodes = edges.where("w2 <> 0").groupBy(F.xxhash64("lang", "w1", "w2").alias("node")).agg(F.sum("n").alias("n"))
    share = F.col("n") * 1000 > F.sum("n").over(Window.partitionBy())
    return [r.node for r in nodes.withColumn("common", share).where("common").collect()]


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to three words with at least ``least`` occurrences: ``lang``, ``phrase``, ``words``, ``n``.

    Occurrences lie within pieces and may overlap; A-Z count as a-z. The row with 0 ``words`` has the
    number of all words of a language. A null ``lang`` is ``und``; null and empty texts have no words.
    Repeated rows each count, other columns are not read, and an empty table gives an empty result.

    Words are counted by 64-bit numbers. Should a frequent word ever share its number with another one,
    the job fails rather than add their counts up.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.limit(SAMPLE_TEXTS)
    short = _common_words(_with_edges(sample, np.empty(0, np.int64)))
    common = _common_nodes(_with_edges(sample, short))
    # All edges of a node meet in one task, except those of very common nodes, which are spread by their last word.
    spread = F.when(F.xxhash64("lang", "w1", "w2").isin(common), F.pmod(F.xxhash64("w3"), F.lit(SPREAD))).otherwise(-1)
    node = ["lang", "w1", "w2", "part"]
    edges = _with_edges(texts, short).withColumn("part", spread).repartition(*node)
    edges = edges.groupBy(*node, "w3", "name").agg(F.sum("n").alias("n"))

    zero, frequent = F.lit(0).cast("long"), F.col("n") >= least
    # A node's flow: the edges that leave it, and the pieces that end in it, which already bear its name.
    own, shorter = F.struct("w3", "n"), F.struct(zero.alias("w3"), "n")
    flow = F.when((F.col("w3") != 0) & frequent, F.array(own, shorter)).otherwise(F.array(shorter))
    nodes = edges.select(*node, "name", F.inline(flow)).groupBy(*node, "w3", "name").agg(F.sum("n").alias("n"))

    counts, key = nodes, ["lang", "w1", "w2", "w3", "name"]
    for size in (2, 1):
        own = F.struct("w1", "w2", "w3", "n")
        shorter = F.struct(*((F.col("w1") if k < size else zero).alias(f"w{k}") for k in (1, 2, 3)), "n")
        keep = frequent | (F.col("part") >= 0) if size == 2 else frequent
        flow = F.when(keep, F.array(own, shorter)).otherwise(F.array(shorter))
        whole = (F.col(f"w{size}") != 0) & (F.col(f"w{size + 1}") == 0) & F.col("name").isNull()
        counts = counts.select("lang", "name", F.inline(F.when(whole, flow).otherwise(F.array(own))))
        counts = counts.groupBy(*key).agg(F.sum("n").alias("n"))
    counts = counts.where(frequent | F.col("name").isNotNull() | (F.col("w1") == 0))
    counts = stored(counts, "numbered_phrases")
    phrases = counts.where("name is null")
    used = phrases.select(F.explode(F.array("lang", "w1", "w2", "w3")).alias("number")).distinct()
    same = F.when(F.min("name") == F.max("name"), F.min("name")).otherwise(F.raise_error(F.lit("two words share a number")))
    names = counts.where("name is not null").select(F.col("w1").alias("number"), "name")
    names = stored(names.join(used, "number").groupBy("number").agg(same.alias("name")), "word_names")
    for column in ("lang", "w1", "w2", "w3"):
        named = names.select(F.col("number").alias(column), F.col("name").alias(f"{column}_name"))
        phrases = phrases.join(named, column, "inner" if column == "lang" else "left")
    words = ["w1_name", "w2_name", "w3_name"]
    return phrases.select(
        F.col("lang_name").alias("lang"),
        F.concat_ws(" ", *words).alias("phrase"),
        sum((F.col(f"w{k}") != 0).cast("int") for k in (1, 2, 3)).alias("words"),
        "n",
    )


def _ratio(together: Column, left: Column, right: Column) -> Column:
    """Millionths of ``together ** 2 / (left * right)``, rounded down; exact beyond 64 bits."""
    a, l, r = (x.cast("decimal(15,0)") for x in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def phrase_paths(counts: DataFrame) -> DataFrame:
    """Compact the graph of frequent phrases into paths: ``lang``, ``edges`` (phrases in order) and their count ``n``.

    An edge goes on into the next one if both occur as often as the node between them. Each edge points
    at the edge after it; in every round it points twice as far, until all point at the last of their
    path. Pieces end, so no path is a ring.
    """
    nodes = counts.where("words = 2").select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))
    edges = counts.where("words = 3").select(
        "lang",
        F.col("phrase").alias("edge"),
        F.substring_index("phrase", " ", 2).alias("tail"),
        F.substring_index("phrase", " ", -2).alias("head"),
        "n",
    )
    unbranched = F.col("flow") == F.col("n")
    goes_on = edges.join(nodes.withColumnRenamed("node", "head"), ["lang", "head"]).where(unbranched)
    follows = edges.join(nodes.withColumnRenamed("node", "tail"), ["lang", "tail"]).where(unbranched)
    after = goes_on.select("lang", "edge", F.col("head").alias("node")).join(
        follows.select("lang", F.col("tail").alias("node"), F.col("edge").alias("last")), ["lang", "node"]
    )
    jumps = stored(after.select("lang", "edge", "last", F.lit(1).alias("steps")), "phrase_jumps")
    while True:
        further = jumps.select("lang", F.col("edge").alias("last"), F.col("last").alias("next"), F.col("steps").alias("more"))
        jumps = stored(
            jumps.join(further, ["lang", "last"], "left").select(
                "lang",
                "edge",
                F.coalesce("next", "last").alias("last"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.col("next").isNotNull().alias("moved"),
            ),
            "phrase_jumps",
        )
        if jumps.where("moved").isEmpty():
            break
        jumps = jumps.drop("moved")
    placed = edges.join(jumps, ["lang", "edge"], "left").select(
        "lang", F.coalesce("last", "edge").alias("last"), F.coalesce("steps", F.lit(0)).alias("left"), "edge", "n"
    )
    in_order = F.sort_array(F.collect_list(F.struct("left", "edge")), asc=False)["edge"]
    return placed.groupBy("lang", "last", "n").agg(in_order.alias("edges")).select("lang", "edges", "n")


def collocations(
    documents: DataFrame, least: int = LEAST_COUNT, within_percent: int = WITHIN_PERCENT, top: int = TOP_PHRASES
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that hold together best.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's number of words ``n``, and ``score``, millionths of ``a * a / (l * r)``. Of the cuts into two
    parts the one with the lowest score counts, then the first. A phrase is left out if a longer one with
    at least ``least`` occurrences holds it and has ``within_percent`` of its occurrences. Ties go by count,
    then by phrase. Odd rows are treated as in ``phrase_counts``.
    """
    counts = stored(phrase_counts(documents, least), "phrase_counts")
    paths = stored(phrase_paths(counts), "phrase_paths")
    words = counts.where("words = 1").select("lang", F.col("phrase").alias("word"), F.col("n").alias("times"))
    pairs = counts.where("words = 2").select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))

    # Inside a path, both parts of two words occur as often as the path; at its ends they are looked up.
    first, last = (F.substring_index(F.element_at("edges", i), " ", k) for i, k in ((1, 2), (-1, -2)))
    ends = (
        paths.withColumns({"first": first, "last": last})
        .join(pairs.toDF("lang", "first", "begins"), ["lang", "first"])
        .join(pairs.toDF("lang", "last", "stops"), ["lang", "last"])
    )
    triples = ends.select("lang", "n", "begins", "stops", F.size("edges").alias("size"), F.posexplode("edges").alias("at", "phrase"))
    triples = triples.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        F.when(F.col("at") == 0, F.col("begins")).otherwise(F.col("n")).alias("front"),
        F.when(F.col("at") == F.col("size") - 1, F.col("stops")).otherwise(F.col("n")).alias("back"),
    )
    inner = F.transform(F.slice("edges", 2, F.greatest(F.size("edges") - 1, F.lit(0))), lambda x: F.substring_index(x, " ", 2))
    within = ends.select("lang", "n", F.explode(F.concat(F.array("first", "last"), inner)).alias("node"))
    within = within.groupBy("lang", "node").agg(F.max("n").alias("longer"))
    free = pairs.join(within, ["lang", "node"], "left").where(
        F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("flow") * within_percent
    )
    none = F.lit(None).cast("long")
    both = triples.union(free.select("lang", F.col("node").alias("phrase"), F.col("flow").alias("a"), none, none))

    both = both.withColumns({"w1": F.substring_index("phrase", " ", 1), "w2": F.substring_index("phrase", " ", -1)})
    both = both.join(words.toDF("lang", "w1", "f1"), ["lang", "w1"]).join(words.toDF("lang", "w2", "f2"), ["lang", "w2"])
    cut = F.struct(F.col("f1").alias("l"), F.coalesce("back", "f2").alias("r"))
    other = F.struct(F.col("front").alias("l"), F.col("f2").alias("r"))
    scored = both.withColumns({"cut": cut, "other": other}).withColumns(
        {"score": _ratio(F.col("a"), F.col("cut.l"), F.col("cut.r")), "second": _ratio(F.col("a"), F.col("other.l"), F.col("other.r"))}
    )
    lower = F.col("second") < F.col("score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return (
        scored.withColumns({"cut": F.when(lower, F.col("other")).otherwise(F.col("cut")), "score": F.least("score", "second")})
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents whose words hold together best, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
