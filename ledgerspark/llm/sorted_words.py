"""Pointers to the words of Arrow text columns, sorted by multikey quicksort, without copying a word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are taken together up to so many bytes; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 21

#: By the bytes that a word still has: keeps those of eight bytes, the first one highest.
_LEFT = np.array([0, *((1 << 64) - (1 << 64 - 8 * k) for k in range(1, 9))], dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and the bounds of its texts; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    raw = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def map_texts(
    df: DataFrame, convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``convert`` to runs of rows whose ``text`` columns hold ``BYTES_AT_ONCE`` bytes together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BYTES_AT_ONCE, "right")) - 1)
                yield from convert(batch.slice(at, stop - at))
                at = stop

    return df.mapInArrow(run, schema)


def lower_case(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return raw + ((raw >= 0x41) & (raw <= 0x5A)).astype(np.uint8) * np.uint8(32)


def word_pointers(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes; no run crosses a text's bounds."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def sort_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the words by their bytes: the order, and the number of each ordered word's run of equal words.

    A multikey quicksort that takes eight bytes as one character: words are sorted by their first
    character; those that tie and have more bytes are sorted by the next one, until no tie has any.
    """
    # No byte of UTF-8 is 255, so each can be one higher, and 0 is left to stand for the end of a word.
    padded = np.concatenate((raw + np.uint8(1), np.zeros(8, np.uint8)))
    characters = np.ndarray(len(raw) + 1, dtype=">u8", buffer=padded, strides=(1,))
    lengths = ends - starts

    def character(words: np.ndarray, depth: int) -> np.ndarray:
        place = np.minimum(starts[words] + 8 * depth, len(raw))
        return characters[place].astype(np.uint64) & _LEFT[np.clip(lengths[words] - 8 * depth, 0, 8)]

    key = character(np.arange(len(starts)), 0)
    order = np.argsort(key)
    key = key[order]
    opens = np.concatenate((np.ones(min(1, len(key)), bool), key[1:] != key[:-1]))
    at, depth = np.arange(len(order)), 0
    while len(at):
        # Of these places, those that tie with a neighbour and whose last character was full.
        tied = ~opens[at]
        tied[:-1] |= ~opens[at[1:]] & (at[1:] == at[:-1] + 1)
        at = at[tied & (key & np.uint64(0xFF) != 0)]
        depth += 1
        if not len(at):
            break
        group = np.cumsum(opens[at])
        key = character(order[at], depth)
        turn = np.lexsort((key, group))
        order[at], key = order[at[turn]], key[turn]
        opens[at[1:]] |= (group[1:] == group[:-1]) & (key[1:] != key[:-1])
    return order, np.cumsum(opens) - 1


def words_at(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words as an Arrow string column."""
    lengths = ends - starts
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    held = raw[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]
    column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(held))
    return column.cast(pa.string())
