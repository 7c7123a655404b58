"""Collocations against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def _plain_collocations(rows, least, within, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if len(p) == 2 and 100 * longer[p] >= within * a:
                continue
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((" ".join(p), a, found[p[:k]], found[p[k:]], totals[lang], score))
        scored.sort(key=lambda x: (-x[-1], -x[1], x[0].encode()))
        out += [(lang, i, *x) for i, x in enumerate(scored[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, within, top", [(3, 50, 2000), (2, 80, 15), (1, 101, 2000)])
def test_equals_plain_version(spark, least, within, top):
    pick = random.Random(5)
    words = ["a", "a\0", "b", "Ab", "été", "out of", "very-long-word-indeed", "x", "y"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(pick.randint(0, 25))) for _ in range(90)]
    # Long passages without branches, which become paths of many edges.
    texts += [" ".join(f"w{i}" for i in range(40))] * 4 + [" ".join(f"w{i}" for i in range(20, 60)) + "! the end"] * 3
    texts += [None, "", " , ", "a", "a b", "a a a a a a", "a " * 50_000]
    rows = [(i % 50 or None, t, pick.choice(["en", "fr", None]), "clash", "clash") for i, t in enumerate(texts)]
    found = co.collocations(spark.createDataFrame(rows, SCHEMA), least, within, top).collect()
    assert sorted(map(tuple, found)) == _plain_collocations(rows, least, within, top)


def test_paths_are_compact(spark):
    rows = [(i, "one two three four five. five four" if i < 3 else "zero one two", "en", "", "") for i in range(5)]
    paths = co.phrase_paths(co.phrase_counts(spark.createDataFrame(rows, SCHEMA), 1)).collect()
    assert sorted((p.n, p.edges) for p in paths) == [
        (2, ["zero one two"]),
        (3, ["one two three", "two three four", "three four five"]),
    ]


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 123_456_789_012, 223_456_789_013, 323_456_789_017
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(co._ratio(*(co.F.col(x) for x in "alr"))).first()[0] == 10**6 * a * a // (l * r)
