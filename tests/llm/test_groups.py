"""Near-duplicate texts and vectors against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import ngram_join, vector_dedup
from ledgerspark.llm.components import components
from ledgerspark.llm.prefix_tree import similar
from ledgerspark.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, node string, component long"


def _joined(n: int, links) -> list[int]:
    group = list(range(n))
    for a, b in links:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


def _texts() -> list[tuple]:
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(30)]
    rows: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "x " * 4000, "x " * 9]
    for length in (8, 40, 90, 400, 1500):
        first = [word() for _ in range(length)]
        for changes in (0, 0, 1, length // 60, length // 45, length // 30, length // 10):
            copy = list(first)
            for _ in range(changes):
                copy[pick.randrange(length)] = word()
            rows.append(" ".join(copy).capitalize())
        rows.append(" ".join([*passage, *(word() for _ in range(length))]))
    return [(i, text, "clash", 1) for i, text in enumerate(rows)] + [(3, "one", None, None), (None, "one two", None, None)]


def test_groups_equal_brute_force(spark):
    rows = _texts()
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    group = _joined(len(rows), links)
    least = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None) for g in group}
    wanted = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))
    assert len(links) > 20


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(_texts(), SCHEMA)
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and 4 not in ids and {0, 1, 2, 5} <= set(ids) and None not in ids


def test_empty_tables(spark):
    assert ngram_join.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 25), max_size=15), max_size=12), st.sets(st.integers(0, 25)), st.sampled_from([50, 80]))
def test_prefix_tree_equals_brute_force(members, probe, percent):
    ordered = [np.array(sorted(m), np.uint64) for m in members]
    wanted = [i for i, m in enumerate(members) if 100 * len(m & probe) >= percent * len(m | probe)]
    assert similar(np.array(sorted(probe), np.uint64), ordered, percent) == wanted


def test_shingles_do_not_depend_on_neighbouring_texts():
    texts = ["a b c d e f", None, "A  b\tc d e f", "é " * 3, "x" * 70_000 + " a b c d e f"]
    together = list(shingle_sets(texts))
    assert all((list(shingle_sets([t]))[0] == s).all() for t, s in zip(texts, together))
    assert (together[0] == together[2]).all() and len(together[0]) == 2 and len(together[1]) == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + draw.normal(size=16) * 0.25).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[5]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = _joined(len(vectors), np.argwhere(near))
    rows = [(i, v, "extra") for i, v in enumerate([*vectors, *odd])]
    found = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"))
    got = {r.vec_id: r for r in found.collect()}
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(vectors), len(rows)))
    links = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.97 * (near.sum() - len(vectors)) <= links <= near.sum() - len(vectors)
    assert [got[i].component_id for i in range(len(vectors))] == group


@pytest.mark.parametrize("classes", [0, 1, 10**4, 10**9])
def test_more_vectors_get_more_bits_and_tables(classes):
    tables, bits = vector_dedup.tables_and_bits(classes)
    assert (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables <= 0.0101
