"""Blocks of lines of whole texts with digests and offsets, and cutting spans out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import map_rows
from ledgerspark.llm.shingles import chunks, mix, numbered_words, powers


def line_blocks(documents: DataFrame, least_words: int) -> DataFrame:
    """The shortest blocks of neighbouring lines that have ``least_words`` words or more.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``word`` and ``next_word`` (the block's first word, from 0,
    and the one after it), ``start`` and ``stop`` (in code points) and ``digest``. From every line, one block runs
    forwards and one backwards, each until it has enough words; together they cover each longer block.

    A line's span runs to the start of the next line with a word, so it includes the line end. Digests ignore the
    case of A-Z, the amount of white space and one punctuation mark at the end of each word. Texts with fewer words,
    null and empty ones among them, have no blocks.
    """
    ignored = np.zeros(256, dtype=bool)
    ignored[list(b".,;:!?")] = True

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = 0
        up = down = np.empty(0, np.uint64)
        for held in chunks(batch.column("text").to_pylist()):
            rows, done = np.arange(done, done + len(held)), done + len(held)
            raw = np.frombuffer(b"".join(held), dtype=np.uint8)
            if len(raw) > len(up):
                up, down = powers(len(raw))
            bounds = np.cumsum([0, *map(len, held)])
            starts, _, numbers = numbered_words(raw, bounds, up, down, ignored)
            if not len(starts):
                continue
            text = np.searchsorted(bounds, starts, "right") - 1
            lines = np.searchsorted(np.flatnonzero(raw == 0x0A), starts)
            at = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (lines[1:] != lines[:-1])))
            owner = text[at]
            opens = np.append(True, owner[1:] != owner[:-1])
            begin = np.where(opens, bounds[owner], starts[at])
            end = np.where(np.append(opens[1:], True), bounds[owner + 1], np.append(begin[1:], 0))

            words = np.append(at, len(starts))
            ahead = np.searchsorted(words, words[:-1] + least_words) - 1
            back = np.searchsorted(words, words[1:] - least_words, "right") - 1
            line = np.arange(len(at))
            first, last = np.concatenate((line, back)), np.concatenate((ahead, line))
            inside = (first >= 0) & (last < len(at))
            first, last = first[inside], last[inside]
            first, last = np.unique(np.stack((first, last))[:, owner[first] == owner[last]], axis=1)

            sums = np.append(np.uint64(0), np.cumsum(numbers * up[: len(starts)]))
            count = words[last + 1] - words[first]
            digest = mix((sums[words[last + 1]] - sums[words[first]]) * down[words[first]] + count.astype(np.uint64))
            points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
            offset = points[bounds[owner[first]]]
            word = words[first] - np.searchsorted(text, owner[first])
            row = pa.array(rows[owner[first]])
            places = (word, word + count, points[begin[first]] - offset, points[end[last]] - offset)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(row),
                    batch.column("text_key").take(row),
                    *(pa.array(x.astype(np.int32)) for x in places),
                    pa.array(digest.view(np.int64)),
                ],
                names=["doc_id", "text_key", "word", "next_word", "start", "stop", "digest"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"),
        convert,
        f"doc_id {kind}, text_key long, word int, next_word int, start int, stop int, digest long",
    )


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the text outside their spans as column ``kept_text`` and the spans as ``removed``.

    ``spans`` has ``doc_id``, ``text_key``, and ``removed``: ascending, disjoint structs that begin with
    ``start`` and ``stop`` in code points. A document without spans keeps its text.
    """
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "removed")
    rows = documents.join(
        spans, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), "left"
    )

    def between(i):
        begin = F.coalesce(F.get("removed", i - 1)["stop"], F.lit(0))
        end = F.coalesce(F.get("removed", i)["start"], F.length("text"))
        return F.substring(F.col("text"), begin + 1, end - begin)

    kept = F.array_join(F.transform(F.sequence(F.lit(0), F.size("removed")), between), "")
    kept = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    return rows.withColumn("kept_text", kept).drop("_doc_id", "_text_key")
