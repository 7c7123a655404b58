"""The audit of sources against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm import source_audit
from ledgerspark.llm.sorted_words import sort_words

SCHEMA = "doc_id long, text string, lang string, source string, n string, term string"


def _plain_audit(rows, least, top):
    """Expected result rows, computed with unbounded integers."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    out = []
    for lang in holding:
        kept = {t for t, n in holding[lang].items() if n >= least}
        own = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def share(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        shares, usual = {s: share(c) for s, c in own.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, p[t] - usual[t]) for t in kept if own[s][t] and p[t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(found[: top if part == "term" else None], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 5), (1, 1000), (1000, 5)])
def test_audit_equals_plain_version(spark, least, top):
    pick = random.Random(7)
    words = ["Apfel", "apfel", "été", "Été", "a", "straightforwardness", "straightforwardly", "x9y", "don't", "日本", "e" * 50]
    rows = [
        (i, " ".join(pick.choices(words, k=pick.randint(0, 12))), pick.choice(["de", "fr", None]), pick.choice("abc"), "x", "y")
        for i in range(80)
    ]
    rows += [(80, None, "de", "a", "", ""), (80, None, "de", "a", "", ""), (None, "", "it", None, "", ""), (None, "a " * 90_000, "fr", "", "", "")]
    found = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA), least, top).collect()
    assert sorted(map(tuple, found)) == _plain_audit(rows, least, top)


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_beyond_64_bits(spark):
    count, total, terms = 7_654_321_987_654_321, 9_123_456_789_012_345, 77_777
    row = spark.createDataFrame([(count, total, terms)], "c long, t long, v long")
    share = source_audit._share(*(source_audit.F.col(x) for x in "ctv"))
    assert row.select(share).first()[0] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_sorted_words_equal_a_plain_sort():
    pick = random.Random(3)
    for _ in range(50):
        words = [bytes(pick.choices(b"\x00ab", k=pick.choice([1, 7, 8, 9, 16, 17, 40]))) for _ in range(pick.randint(0, 50))]
        words += words[:20]
        ends = np.cumsum([len(w) + 1 for w in words], dtype=int) - 1
        starts = ends - np.array([len(w) for w in words], int)
        order, runs = sort_words(np.frombuffer(b" ".join(words), np.uint8), starts, ends)
        distinct = sorted(set(words))
        assert [words[i] for i in order] == [distinct[r] for r in runs] == sorted(words)
