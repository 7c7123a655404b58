"""Mix sources to target weights in fixed-length blocks of words.

A source's documents lie end to end in a pseudorandom order and are cut into blocks. The mix has as
many slots for a source as its target fills; each slot falls into an output shard of its own draw,
so shards have multinomial counts of every source while the totals meet the targets. A slot's block
comes from a pseudorandom permutation of the source's block numbers, and documents are joined with
the drawn blocks by number. Everything is a Spark expression, and no step sorts or gathers a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import broadcast_if_small, stored

BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 16
WEIGHTS = (3, 1, 2)
GROWTH = 1.5
MOST_TIMES = 2

_WORD = r"[^\x20\x09-\x0D]+"
_PARTS = 1024
_SLOTS_AT_ONCE = 4096
_ROUNDS = 10


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from rows of ``source`` and ``size``: a row per source.

    Sources in code point order, null last, have the ``WEIGHTS`` in turn and share ``GROWTH`` times all
    words. None gets more than ``MOST_TIMES`` its own words; the rest is shared by weight among the
    others. That is the smallest of a source's limit and ``level * weight``, for the level that gives
    out everything.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.isnull("source"), "source")) - 1
    before = everything.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = GROWTH * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", place)
        .withColumn("weight", F.array(*map(F.lit, WEIGHTS))[F.col("place") % len(WEIGHTS)])
        .withColumn("limit", F.col("source_size") * MOST_TIMES)
        .withColumn("level", left / weights)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
        )
    )


def permuted(number: Column, count: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``count - 1``: each round swaps pairs that add up to a random sum, or not."""

    def swap(i: Column, turn: Column) -> Column:
        twin = F.pmod(F.pmod(F.xxhash64(key, turn), count) - i, count)
        return F.when(F.xxhash64(key, turn, F.greatest(i, twin)).bitwiseAND(1) == 1, twin).otherwise(i)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number, swap)


def draw_blocks(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``source``, ``slot``, output ``shard``, ``block``, and ``words`` taken from its start.

    A source's slots take all its blocks as often as its target allows, then some of them, in
    permuted order. The last block may be short and comes last; the last slot is cut at the target.
    """
    wanted = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("long")
    rest = F.col("wanted") % F.col("source_size")
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS))
    # The rows are few until they are expanded, so the number of tasks is set here.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (
        targets.where("source_size > 0")
        .withColumns({"wanted": wanted, "blocks": blocks})
        .withColumn("slots", F.floor(F.col("wanted") / F.col("source_size")) * F.col("blocks") + F.ceil(rest / BLOCK_WORDS))
        .withColumn("shards", shards)
        .where("slots > 0")
        .withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(_SLOTS_AT_ONCE).cast("long"))))
        .repartition(tasks, "source", "begin")
    )
    slot = F.explode(F.sequence("begin", F.least(F.col("begin") + _SLOTS_AT_ONCE, F.col("slots")) - 1))
    whole = F.floor(F.col("source_size") / BLOCK_WORDS)
    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    left = F.least(F.col("wanted") - turn * F.col("source_size"), F.col("source_size")) - place * BLOCK_WORDS
    block = F.when(place < whole, permuted(place, whole, F.col("source"))).otherwise(place)
    return runs.withColumn("slot", slot).select(
        "source",
        "slot",
        F.pmod(F.xxhash64("source", "slot"), F.col("shards")).alias("shard"),
        block.alias("block"),
        F.least(F.lit(BLOCK_WORDS), left).alias("words"),
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """How much the mix takes of every document; one result row per input row.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``source``, ``size`` in words, ``source_size``,
    ``target`` (words wanted of the source), ``taken`` (words taken, repeats counted) and ``parts``: the
    ranges of words taken, each with how often. A source's taken words equal its rounded target, and
    the same documents always give the same mix.

    Null and empty texts have size 0 and nothing taken; a null ``source`` is a source of its own.
    Repeated rows each keep their row. Other columns are not read; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", "size")
    sized = stored(
        documents.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
        .withColumn("order", order)
        .withColumn("part", F.pmod("order", F.lit(_PARTS))),
        "document_sizes",
    )
    targets = stored(source_targets(sized), "source_targets")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size", "text_key")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumn("begin", F.col("begin") + F.col("offset"))
        .select("doc_id", "source", "text_key", "size", "begin")
    )
    first, last = F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("begin") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))

    drawn = draw_blocks(targets).select(F.col("source").alias("s"), F.col("block").alias("b"), "words")
    # Slots grow with the documents, though Spark takes them for as few as the sources they are expanded from.
    drawn = drawn.groupBy("s", "b", "words").agg(F.count("*").alias("times")).hint("merge")
    start = F.greatest(F.col("begin"), F.col("block") * BLOCK_WORDS)
    stop = F.least(F.col("begin") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("words"))
    part = F.struct((start - F.col("begin")).alias("start"), (stop - start).alias("words"), "times")
    taken = (
        pieces.join(drawn, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
        .groupBy("doc_id", "source", "text_key", "size", "begin")
        .agg(F.sort_array(F.collect_list(F.when(F.col("times").isNotNull() & (stop > start), part))).alias("parts"))
    )
    nothing = placed.where("size = 0").select(
        "doc_id", "source", "text_key", "size", "begin", F.lit(None).cast(taken.schema["parts"].dataType).alias("parts")
    )
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + x["words"] * x["times"])
    targets = broadcast_if_small(targets.withColumnRenamed("source", "s"))
    return (
        taken.unionByName(nothing)
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .select("doc_id", "text_key", "source", "size", "source_size", "target", F.coalesce(total, F.lit(0)).alias("taken"), "parts")
    )


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The documents as the mix has them, with all their columns.

    A document occurs once for every time that words of it are taken, each time with the text of the
    words taken then; ``n_chars``, if there is such a column, follows the text.
    """
    keys = ("doc_id", "source", "text_key")
    copies = Window.partitionBy(*keys).orderBy(F.lit(1))
    mixed = stored(mix_documents(documents).select(*keys, "taken", "parts"), "document_parts")
    plan = mixed.where("taken > 0").withColumn("copy", F.row_number().over(copies))
    plan = plan.select(*(F.col(k).alias(f"_{k}") for k in (*keys, "copy")), "parts")
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_key")
    )
    # Only repeated rows are numbered, so that the others' texts are shuffled once.
    repeated = mixed.groupBy(*(F.col(k).alias(f"again_{k}") for k in keys)).agg((F.count("*") > 1).alias("again"))
    repeated = stored(repeated.where("again"), "repeated_rows")
    rows = rows.join(broadcast_if_small(repeated), [F.col(k).eqNullSafe(F.col(f"again_{k}")) for k in keys], "left")
    single = rows.where("again is null").withColumn("copy", F.lit(1))
    rows = single.union(rows.where("again").withColumn("copy", F.row_number().over(copies))).select("row", *keys, "copy")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "copy")]
    most = F.array_max(F.transform("parts", lambda x: x["times"]))
    words = F.regexp_extract_all("row.text", F.lit(_WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    chosen = F.filter("parts", lambda x: x["times"] >= F.col("turn"))

    def piece(x: Column) -> Column:
        own = F.array_join(F.slice("words", x["start"].cast("int") + 1, x["words"].cast("int")), "")
        # The text's last word may have no white space after it, and another piece may follow.
        return F.when(x["start"] + x["words"] == F.size("words"), F.concat(own, F.lit("\n"))).otherwise(own)

    text = F.rtrim(F.array_join(F.transform(chosen, piece), ""), F.lit(" \t\n\x0b\f\r"))
    out = (
        rows.join(plan, same)
        .withColumn("words", words)
        .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), most)))
        .withColumn("mixed", text)
    )
    own = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return out.select(*(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of every document."""
    mixed = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
