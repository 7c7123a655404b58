"""Operators that compare or mix documents. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from ledgerspark.llm import line_dedup, mixing, passage_dedup
from ledgerspark.llm.text_units import line_blocks

SCHEMA = "doc_id long, text string, source string, n_chars long, unit string"


def _words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def _documents(spark, texts, source=lambda i: f"s{i % 4}" if i % 5 else None):
    rows = [(i, t, source(i), len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_single_lines_tile_the_text(spark):
    texts = ["One two. Three!\n\n é four\n", None, "", " \n ", "x", "😀 a. b\nc " * 5000]
    blocks = line_blocks(_documents(spark, texts), 1).orderBy("doc_id", "word").collect()
    for i in (0, 4, 5):
        assert "".join(texts[i][b.start : b.stop] for b in blocks if b.doc_id == i) == texts[i]
    assert {b.doc_id for b in blocks} == {0, 4, 5}
    assert [(b.word, b.next_word) for b in blocks if b.doc_id == 0] == [(0, 3), (3, 5)]


PASSAGE = f"{_words('p', 30)}. {_words('q', 30)}."


def test_repeated_passages_keep_their_first_place(spark):
    texts = [f"{_words('a', 9)} {PASSAGE}", f"Own start. {PASSAGE.upper()} Own end.", f"x\n{PASSAGE}\ny", _words("z", 80), None, "", PASSAGE, "Own end."]
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(_documents(spark, texts)).collect()}
    assert [found[i].text for i in (0, 3, 4, 5, 7)] == [texts[i] for i in (0, 3, 4, 5, 7)]
    # The passage begins within a sentence of document 0, which is its first place all the same.
    assert found[2].text == "x\ny" and found[6].text == ""
    assert [(x.first_doc_id, texts[2][x.start : x.stop]) for x in found[2].removed] == [(0, f"{PASSAGE}\n")]
    assert found[1].text == "Own start. Own end."


def test_repeated_passages_begin_and_end_within_sentences(spark):
    words = _words("w", 300).split()
    texts = [" ".join(words), *(f"é {' '.join(words[i : i + n])} own end{i}" for i, n in ((7, 40), (60, 39), (101, 57), (150, 150)))]
    texts.append(f"{texts[0][:50]}\n" + "again and " * 40)
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(_documents(spark, texts)).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "é own end7", texts[2], "é own end101", "é own end150"]
    assert [found[i].n_removed_words for i in range(6)] == [0, 40, 0, 57, 150, 78]


@pytest.mark.parametrize("remove", [passage_dedup.remove_repeated_passages, line_dedup.remove_shared_lines])
def test_nothing_is_lost_from_the_collection(spark, remove):
    lines = [_words(f"l{i}x", 25) for i in range(12)]
    texts = ["\n".join(lines[(i * k) % 12] for k in range(1, 5)) for i in range(1, 12)]
    kept = {line for r in remove(_documents(spark, texts)).collect() for line in r.text.split("\n")}
    assert kept - {""} == {line for t in texts for line in t.split("\n")}
    assert remove(_documents(spark, [])).count() == 0


def test_longest_lines_in_order():
    places = [5, 1, 2, 9, 3, 8, 4]
    found = [places[i] for i in line_dedup.longest_in_order(places)]
    assert found == [1, 2, 3, 4] and line_dedup.longest_in_order([]) == []


def test_shared_lines_are_aligned_and_short_ones_stay(spark):
    a, b, c = (_words(x, 25) for x in "abc")
    greeting = _words("hello", line_dedup.LEAST_WORDS - 1)
    texts = [f"{a}\n{b}\n{c}", f"new\n{a}\nnew too\n{b}", f"{greeting}\n{_words('o', 90)}"]
    texts += [f"{greeting}\n{_words(f'own{i}x', 60)}" for i in range(12)] + [None, "", texts[0]]
    docs = _documents(spark, texts)
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(docs).collect()}
    assert found[1].text == "new\nnew too\n" and found[1].n_removed_words == 50
    assert all(found[i].text == texts[i] for i in [0, *range(2, len(texts) - 1)])
    assert found[len(texts) - 1].text == ""
    left = line_dedup.drop_shared_lines(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(len(texts) - 1))


def test_long_lines_go_however_many_documents_have_them(spark):
    common = [_words(x, 25) for x in "abc"]
    own = [_words(f"own{i}x", 90) for i in range(40)]
    texts = [f"{common[i % 3]}\n{x}" for i, x in enumerate(own)] + ["\n".join(common)]
    found = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(_documents(spark, texts)).collect()}
    assert [found[i] for i in range(41)] == texts[:3] + own[3:] + [""]


def test_lines_that_occur_twice_go_from_copies(spark):
    a, b, c, d = (_words(x, 12) for x in "abcd")
    texts = [f"{a}\n{b}\n{a}\n{b}", f"{c}\n{a}\n{d}\n{c}", f"{a}\n{b}\n{a}\n{b}", f"{a}\n{d}\n{c}\nnew", f"{b}\n{b}\n{b}\n{b}"]
    found = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(_documents(spark, texts)).collect()}
    # No earlier text has the last one's line twice in a row, and a single one is too short.
    assert [found[i] for i in range(5)] == [*texts[:2], "", "new", texts[4]]


def test_short_lines_of_different_documents_are_no_block(spark):
    lines = [_words(x, 7) for x in "abc"]
    texts = [f"{line}\n{_words(f'own{i}x', 30)}" for i, line in enumerate(lines)] + ["\n".join(lines)]
    found = line_dedup.remove_shared_lines(_documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(texts))


def _stands_in(lines, text):
    return any(text[i : i + len(lines)] == lines for i in range(len(text) - len(lines) + 1))


def test_shared_blocks_equal_those_of_all_pairs(spark):
    """Documents of lines in a common order, so that every shared block can be aligned."""
    draw = random.Random(5)
    pool = [_words(f"line{i}x", draw.randint(1, 14)) for i in range(60)]
    texts = []
    for n in range(60):
        lines, at = [], draw.randrange(30)
        while at < len(pool):
            length = draw.randint(1, 6)
            lines += pool[at : at + length] + [f"own{n}"] * draw.randint(0, 1)
            at += length + draw.randint(0, 25)
        texts.append(lines)
    rows = line_dedup.remove_shared_lines(_documents(spark, ["\n".join(x) for x in texts])).collect()
    for r in rows:
        lines, gone = texts[r.doc_id], set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                long = sum(len(x.split()) for x in lines[i:j]) >= line_dedup.LEAST_WORDS
                if long and any(_stands_in(lines[i:j], x) for x in texts[: r.doc_id]):
                    gone |= set(range(i, j))
        assert [x for x in r.text.split("\n") if x] == [x for i, x in enumerate(lines) if i not in gone]
        for x in r.removed or []:
            block = "\n".join(lines)[x.start : x.stop].strip("\n").split("\n")
            assert x.first_doc_id < r.doc_id and _stands_in(block, texts[x.first_doc_id])
    assert sum(r.n_removed_words > 0 for r in rows) > 20


def test_odd_rows_of_shared_lines(spark):
    """Null ids rank last, repeated rows are treated alike, and a very long text is compared as a whole."""
    long = "\n".join(f"line {i} of a very long text" for i in range(30_000))
    rows = [(None, long), (7, long), (7, long), (9, f"{long}\nnew"), (None, None), (8, None)]
    found = line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, -1 if r.text is None else len(r.text)) for r in found) == [
        (0, -1), (0, 0), (7, len(long)), (7, len(long)), (8, -1), (9, 3)
    ]


def _taken(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
    return sources


def test_mix_meets_its_targets(spark):
    texts = [_words(f"d{i}x", (i * 37) % 400) for i in range(120)] + [None, "", " "]
    docs = _documents(spark, texts, lambda i: None if i % 7 == 0 else "big" if i % 3 else f"s{i % 4}")
    docs = docs.union(docs.where("doc_id in (3, 120)"))
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    sources = _taken(rows)
    assert all(abs(taken - target) <= 0.51 for target, taken, _ in sources.values())
    sizes = {s: x[2] for s, x in sources.items()}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(100):  # the level at which limited shares give out everything
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * weights[s]) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    assert all(sources[s][0] == pytest.approx(min(2 * sizes[s], level * weights[s])) for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))

    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    count = sum(len(re.findall(r"\S+", r.text)) for r in mixed.collect())
    assert count == sum(r.taken for r in rows)


def test_slots_of_the_mix_are_shuffled(spark, capsys):
    """They are as many as all texts have blocks, too many for every task to hold."""
    mixing.mix_documents(_documents(spark, ["a b", "c"])).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_mix_of_nothing(spark):
    assert mixing.mix_documents(_documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix_documents(_documents(spark, [None, ""])).collect()] == [0, 0]


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 37):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("key")).alias("x")).collect()
        assert sorted(r.x for r in found) == list(range(n))


def test_repeated_rows_are_mixed_apart(spark):
    """Each of several equal rows gives the words that the mix takes of it, and no more."""
    texts = [_words(f"r{i}", 150 + i) for i in range(6)]
    rows = [(i, t, "one" if i % 2 else None, 0, "") for i, t in enumerate(texts) for _ in range(1 + 4 * (i < 3))]
    documents = spark.createDataFrame(rows, SCHEMA)
    taken = {r.doc_id: r.n for r in mixing.mix_documents(documents).groupBy("doc_id").agg({"taken": "sum"}).toDF("doc_id", "n").collect()}
    found = dict.fromkeys(taken, 0)
    for r in mixing.mixed_texts(documents).collect():
        found[r.doc_id] += len(r.text.split())
    assert found == taken and sum(taken.values()) > 0
