"""A prefix tree of ordered number sets that finds all sets similar to a given one."""

from __future__ import annotations

import numpy as np


def _shared_start(a: np.ndarray, b: np.ndarray, at: int) -> int:
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[at:n] != b[at:n])
    return at + int(apart[0]) if len(apart) else n


def similar(probe: np.ndarray, members: list[np.ndarray], percent: int) -> list[int]:
    """Positions of the members whose Jaccard similarity with ``probe`` is at least ``percent``.

    All sets are ascending arrays. Members that begin alike share a path of the tree, so what they
    have in common with the probe is counted once. A subtree is left as soon as the numbers that
    remain on either side cannot reach the overlap that its smallest member needs.
    """
    order = sorted(range(len(members)), key=lambda i: members[i].tobytes()) if len(members) > 1 else [0] * len(members)
    found: list[int] = []
    # A node: members order[lo:hi] agree on their first `depth` numbers, `common` of which the probe has.
    nodes = [(0, len(order), 0, 0)]
    while nodes:
        lo, hi, depth, common = nodes.pop()
        if lo == hi:
            continue
        first, last = members[order[lo]], members[order[hi - 1]]
        end = _shared_start(first, last, depth)
        edge = first[depth:end]
        at = np.searchsorted(probe, edge)
        common += int((probe[np.minimum(at, len(probe) - 1)] == edge).sum()) if len(probe) else 0
        sizes = [len(members[i]) for i in order[lo:hi]]
        left = len(probe) - int(np.searchsorted(probe, first[end - 1], "right")) if end else len(probe)
        best = common + min(left, max(sizes) - end)
        if best * (100 + percent) < percent * (len(probe) + min(sizes)):
            continue
        start = lo
        while start < hi:
            own = members[order[start]]
            if len(own) == end:
                if common * (100 + percent) >= percent * (len(probe) + end):
                    found.append(order[start])
                start += 1
                continue
            stop = start + 1
            while stop < hi and len(members[order[stop]]) > end and members[order[stop]][end] == own[end]:
                stop += 1
            nodes.append((start, stop, end, common))
            start = stop
    return sorted(found)
