"""Word shingles of whole texts as 64-bit numbers, computed on the texts' bytes with NumPy.

Words are runs of bytes other than ASCII white space, after A-Z became a-z. A word's number is a
polynomial over a fixed random table of byte values, so all words of many texts are numbered with
a few array operations and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240501))
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts are taken together until they have so many bytes, so that the arrays stay in the cache.
_CHUNK = 1 << 16


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a fixed odd number, and their inverses, modulo 2 ** 64."""
    out = np.ones((2, max(n, _CHUNK)), dtype=np.uint64)
    out[0, 1:], out[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_words(
    raw: np.ndarray, bounds: np.ndarray, up: np.ndarray, down: np.ndarray, ignored_end: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of each word of texts that lie end to end between ``bounds``.

    ``up`` and ``down`` are ``powers(len(raw))`` or longer. A last byte for which ``ignored_end`` is
    true doesn't count in a word's number.
    """
    inside = ~_SPACE[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[: len(raw)], out=total[1:])
    counted = ends if ignored_end is None else ends - ignored_end[raw[ends - 1]]
    return starts, ends, mix((total[counted] - total[starts]) * down[starts])


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, a few at a time."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode()
        if held and size + len(raw) > _CHUNK:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order.

    A text with fewer words is one shingle; a text without words, or null, has none.
    """
    up = down = np.empty(0, np.uint64)
    for held in chunks(texts):
        raw = np.frombuffer(b"".join(held), dtype=np.uint8)
        if len(raw) > len(up):
            up, down = powers(len(raw))
        bounds = np.cumsum([0, *map(len, held)])
        starts, _, numbers = numbered_words(raw, bounds, up, down)
        at = np.searchsorted(starts, bounds)
        n = max(0, len(numbers) - words + 1)
        total = np.zeros(n, np.uint64)
        for k in range(words if n else 0):
            total = total * _WORD_BASE + numbers[k : n + k]
        total = mix(total)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                own = np.sort(total[a : b - words + 1])
                keep = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            else:
                whole = np.zeros(min(1, b - a), np.uint64)
                for x in numbers[a:b]:
                    whole = whole * _WORD_BASE + x
                yield mix(whole + np.uint64(b - a))
