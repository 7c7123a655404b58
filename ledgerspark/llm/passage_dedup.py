"""Remove passages that already stand in an earlier document, wherever they begin and end.

Of every few neighbouring runs of words, the one with the smallest hash is an anchor. The choice depends
on the words alone, so two texts that share ``least_words`` words in a row share an anchor there. Each
anchor is compared with its first place in the collection. Anchors that lie end to end form a passage,
which is then extended word by word, as far as the text around the first place agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import map_rows, stored
from ledgerspark.llm.shingles import chunks, mix, numbered_words, powers

#: Repeated passages of so many words are removed.
LEAST_WORDS = 40

_IGNORED = np.zeros(256, dtype=bool)
_IGNORED[list(b".,;:!?")] = True


def _anchor_words(least_words: int) -> int:
    """Words of an anchor: at least the distance between two anchors, so that those of a passage leave no gap."""
    return least_words // 2 + 1


def text_anchors(documents: DataFrame, least_words: int) -> DataFrame:
    """The anchors of every text: ``doc_id``, ``text_key`` (a hash of the text), ``place`` (its first word) and ``digest``."""
    length = _anchor_words(least_words)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = 0
        up = down = np.empty(0, np.uint64)
        for held in chunks(batch.column("text").to_pylist()):
            first, done = done, done + len(held)
            raw = np.frombuffer(b"".join(held), dtype=np.uint8)
            if len(raw) > len(up):
                up, down = powers(len(raw))
            bounds = np.cumsum([0, *map(len, held)])
            starts, _, numbers = numbered_words(raw, bounds, up, down, _IGNORED)
            n = len(starts) - least_words + 1
            if n < 1:
                continue
            total = np.zeros(len(starts) + 1, np.uint64)
            np.cumsum(numbers * up[: len(starts)], out=total[1:])
            digest = mix((total[length:] - total[:-length]) * down[: len(total) - length])
            least, at = digest[:n].copy(), np.arange(n)
            for i in range(1, least_words - length + 1):
                less = digest[i : i + n] < least
                least[less] = digest[i : i + n][less]
                at[less] = np.flatnonzero(less) + i
            text = np.searchsorted(bounds, starts, "right") - 1
            at = np.unique(at[text[:n] == text[least_words - 1 :]])
            row = pa.array(first + text[at])
            place = at - np.searchsorted(starts, bounds)[text[at]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(row),
                    batch.column("text_key").take(row),
                    pa.array(place.astype(np.int32)),
                    pa.array(digest[at].view(np.int64)),
                ],
                names=["doc_id", "text_key", "place", "digest"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return map_rows(texts, convert, f"doc_id {kind}, text_key long, place int, digest long")


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, and the start and number of each word."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, _, numbers = numbered_words(raw, np.array([0, len(raw)]), *powers(len(raw)), _IGNORED)
    return raw, starts, numbers.view(np.int64)


def _same(a: np.ndarray, b: list[int]) -> int:
    """How many words at the start of both are equal."""
    n = min(len(a), len(b))
    return int(np.append(a[:n] != np.array(b[:n], np.int64), True).argmax())


def _with_text(documents: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """The documents joined with a table by ``doc_id`` and ``text_key``."""
    table = table.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    return documents.join(table, same, how)


def passage_ends(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Where repeated anchors begin and end: rows of ``doc_id``, ``text_key`` and ``ends``.

    ``ends`` lists, by place, structs of ``at`` (a word's number), ``first_doc_id`` and ``around``: the
    words beside the first place, from there outwards. Starts and ends of passages take turns.
    """
    length = _anchor_words(least_words)
    beside = least_words - length
    anchors = stored(text_anchors(documents, least_words), "anchors")
    rank = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key", "place")
    known = anchors.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join deals both sides anew and can split a very common anchor.
    known = stored(known.select("digest", "first"), "repeated_anchors")
    again = anchors.join(known, "digest").where(rank > F.col("first")).dropDuplicates(["doc_id", "text_key", "place"])
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("place")

    def end(at, first, first_at, after):
        return F.struct(
            at.alias("at"),
            first["doc_id"].alias("first_doc_id"),
            first["text_key"].alias("first_key"),
            first_at.alias("first_at"),
            F.lit(after).alias("after"),
        )

    start = end(F.col("place"), F.col("first"), F.col("first.place"), False)
    stop = end(F.col("place") + length, F.col("first"), F.col("first.place") + length, True)
    opens = F.coalesce(F.col("place") - F.lag("place").over(in_text) > length, F.lit(True))
    closes = F.coalesce(F.lead("place").over(in_text) - F.col("place") > length, F.lit(True))
    ends = again.select("doc_id", "text_key", F.array_compact(F.array(F.when(opens, start), F.when(closes, stop))).alias("ends"))
    ends = stored(ends.select("doc_id", "text_key", F.inline("ends")), "passage_ends")

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, places, sides, around = [], [], [], []
        for i, (text, wanted) in enumerate(zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist())):
            numbers = _words(text)[2]
            for x in wanted:
                at = x["first_at"]
                rows.append(i)
                places.append(at)
                sides.append(x["after"])
                around.append(numbers[at : at + beside] if x["after"] else numbers[max(0, at - beside) : at][::-1])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "_text_key")),
                pa.array(places, pa.int32()),
                pa.array(sides, pa.bool_()),
                pa.array(around, pa.list_(pa.int64())),
            ],
            names=["d", "t", "p", "s", "around"],
        )

    wanted = ends.groupBy(F.col("first_doc_id").alias("doc_id"), F.col("first_key").alias("text_key")).agg(
        F.collect_set(F.struct("first_at", "after")).alias("wanted")
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = map_rows(
        _with_text(documents, wanted, "inner").select("doc_id", "_text_key", "text", "wanted"),
        convert,
        f"d {kind}, t long, p int, s boolean, around array<long>",
    )
    found = stored(found.dropDuplicates(["d", "t", "p", "s"]), "first_places")
    same = F.col("first_doc_id").eqNullSafe(F.col("d")) & (F.col("first_key") == F.col("t"))
    return (
        ends.join(found, same & (F.col("first_at") == F.col("p")) & (F.col("after") == F.col("s")))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("at", "after", "first_doc_id", "around"))).alias("ends"))
    )


def _cut(text: str, ends: list[dict], least_words: int) -> tuple[str, list[tuple]]:
    """The text without its repeated passages, and their start, stop, number of words and first document."""
    raw, starts, numbers = _words(text)
    passages: list[list] = []
    for opening, closing in zip(ends[::2], ends[1::2]):
        start = opening["at"] - _same(numbers[: opening["at"]][::-1], opening["around"])
        stop = closing["at"] + _same(numbers[closing["at"] :], closing["around"])
        if passages and start <= passages[-1][1]:
            passages[-1][1] = max(stop, passages[-1][1])
        else:
            passages.append([start, stop, opening["first_doc_id"]])
    # A passage runs to the next word's start, and those at the text's edges to the edge.
    edges = np.append(starts, len(raw))
    edges[0] = 0
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[edges].tolist()
    removed = [(points[a], points[b], b - a, first) for a, b, first in passages if b - a >= least_words]
    cuts = [0, *(x for span in removed for x in span[:2]), len(text)]
    return "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), removed


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document's text without its repeated passages: ``doc_id``, ``text``, ``n_removed_words`` and ``removed``.

    Places are ranked by document id (null last), then by place in the text; the first one of a passage
    stays. Words are compared without the case of A-Z and one punctuation mark at their end. ``removed``
    lists structs of ``start``, ``stop`` (code points of the original text), ``n_words`` and
    ``first_doc_id``, an earlier place of the passage's start.

    Rows with the same id and text count as one document and are treated alike. A null text stays null
    and an empty one empty. Other columns are not read, and an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, spans = batch.column("text").to_pylist(), []
        for i, ends in enumerate(batch.column("ends").to_pylist()):
            removed = []
            if ends:
                texts[i], removed = _cut(texts[i], ends, least_words)
            spans.append([dict(zip(("start", "stop", "n_words", "first_doc_id"), x)) for x in removed] or None)
        span = {"start": pa.int32(), "stop": pa.int32(), "n_words": pa.int64(), "first_doc_id": batch.column("doc_id").type}
        total = [sum(x["n_words"] for x in removed or ()) for removed in spans]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(texts, pa.string()),
                pa.array(total, pa.int64()),
                pa.array(spans, pa.list_(pa.struct(list(span.items())))),
            ],
            names=["doc_id", "text", "n_removed_words", "removed"],
        )

    return map_rows(
        _with_text(documents, passage_ends(documents, least_words), "left").select("doc_id", "text", "ends"),
        convert,
        f"doc_id {kind}, text string, n_removed_words long,"
        f" removed array<struct<start: int, stop: int, n_words: long, first_doc_id: {kind}>>",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
