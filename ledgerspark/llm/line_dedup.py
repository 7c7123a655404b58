"""Remove lines that a document has in common with an earlier one, found by aligning the two.

Documents meet through blocks of neighbouring lines: the shortest ones that have enough words, each known by a
hash. Every block that also stands in an earlier document points at the first document that has it. The blocks
that two documents share in this way are aligned as in a patience diff, by the longest sequence in the same
order on both sides, and aligned blocks are removed from the later document, however many documents have them.
A removed block stands in one earlier document as it is, without other lines in between.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import map_rows, stored
from ledgerspark.llm.text_units import line_blocks, without_spans

#: Aligned blocks of fewer words stay.
LEAST_WORDS = 20


def longest_in_order(places: list) -> list[int]:
    """Positions of a longest ascending subsequence of distinct values, by patience sorting."""
    tops: list = []
    heads: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(heads[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        heads[pile : pile + 1] = [i]
    found, i = [], heads[-1] if heads else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def common_blocks(shared: list[dict]) -> list[dict]:
    """Align a document's shared blocks with the earlier documents that have them.

    A shared block has its place in the document (``word`` to ``next_word``, ``start`` to ``stop``), the earlier document
    (``first_id``, ``first_key``) and its ``place`` there. Returns ascending, disjoint blocks, each contiguous on both sides.
    """
    partners: dict[tuple, list[dict]] = {}
    for x in sorted(shared, key=lambda x: (x["word"], x["next_word"])):
        partners.setdefault((x["first_id"], x["first_key"]), []).append(x)
    aligned = [
        xs[i] | {"aligned_with": (partner, xs[i]["place"] - xs[i]["word"])}
        for partner, xs in partners.items()
        for i in longest_in_order([(x["place"], i) for i, x in enumerate(xs)])
    ]
    blocks: list[dict] = []
    for x in sorted(aligned, key=lambda x: (x["word"], x["next_word"])):
        before = blocks[-1] if blocks else None
        if before and x["next_word"] <= before["next_word"]:
            continue
        if before and x["word"] <= before["next_word"]:
            if x["aligned_with"] == before["aligned_with"]:
                before.update(next_word=x["next_word"], stop=x["stop"])
                continue
            x.update(word=before["next_word"], start=before["stop"])
        blocks.append(x)
    return [
        {"start": x["start"], "stop": x["stop"], "n_words": x["next_word"] - x["word"], "first_doc_id": x["first_id"]}
        for x in blocks
    ]


def aligned_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of lines that documents share with earlier ones: ``doc_id``, ``text_key`` and ``removed``.

    ``removed`` lists structs of ``start``, ``stop`` (code points of the original text), ``n_words`` and
    ``first_doc_id``, the earlier document that has the whole block. The first document with a block always keeps it.
    """
    blocks = stored(line_blocks(documents, LEAST_WORDS), "line_blocks")
    rank = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    known = (
        blocks.groupBy("digest")
        .agg(F.min(F.struct(rank.alias("rank"), F.col("word").alias("place"))).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Stored, so that the join deals both sides anew and can split a very common block.
    known = stored(known.select("digest", "first"), "shared_blocks")
    place = F.struct(
        "word",
        "next_word",
        "start",
        "stop",
        F.col("first.rank.doc_id").alias("first_id"),
        F.col("first.rank.text_key").alias("first_key"),
        F.col("first.place").alias("place"),
    )
    later = blocks.join(known, "digest").where(rank > F.col("first.rank"))
    shared = later.groupBy("doc_id", "text_key").agg(F.collect_set(place).alias("shared"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    removed = f"array<struct<start: int, stop: int, n_words: int, first_doc_id: {kind}>>"
    numbers = [(name, pa.int32()) for name in ("start", "stop", "n_words")]

    def align(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block = pa.struct([*numbers, ("first_doc_id", batch.column("doc_id").type)])
        found = pa.array([common_blocks(x) for x in batch.column("shared").to_pylist()], pa.list_(block))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), found], names=["doc_id", "text_key", "removed"]
        )

    return map_rows(shared, align, f"doc_id {kind}, text_key long, removed {removed}")


def remove_shared_lines(documents: DataFrame) -> DataFrame:
    """Every document's text without the blocks of lines that it shares with an earlier document.

    Returns ``doc_id``, ``text``, ``n_removed_words`` and ``removed``. Rows with the same id and text count
    as one document and are treated alike; a null id ranks last. A null text stays null and an empty
    one empty. Other columns are not read, and an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["n_words"])
    return without_spans(documents, aligned_blocks(documents)).select(
        "doc_id", F.col("kept_text").alias("text"), F.coalesce(total, F.lit(0)).alias("n_removed_words"), "removed"
    )


def drop_shared_lines(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without shared lines and without those that have no words left.

    ``n_chars``, if there is such a column, follows the text. Rows that had no words before stay.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = without_spans(documents.select("doc_id", "text", row), aligned_blocks(documents.select("doc_id", "text")))
    own = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.where(F.col("removed").isNull() | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns)
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has."""
    return remove_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
