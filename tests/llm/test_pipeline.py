"""All stages of the corpus pipeline one after the other. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ledgerspark.llm import ngram_join
from ledgerspark.llm.byte_bpe import decode_texts
from ledgerspark.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(i: int, n: int = 60) -> str:
    return "\n".join(" ".join(f"w{i}x{k}y{j}" for j in range(10)) for k in range(n // 10))


def _tables() -> set[str]:
    root = work_root(corpus_pipeline.SparkSession.active()).removeprefix("file:") + "/llm"
    return {x for x in os.listdir(root) if os.listdir(f"{root}/{x}")} if os.path.isdir(root) else set()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_pipeline(spark, tmp_path):
    rows = [(i, _text(i), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, _text(1), "en", "s1", 1), (101, _text(2) + " more", "en", "s2", 1), (102, "too short", "en", "s0", 1)]
    rows += [(3, _text(3), "en", "s0", 1), (None, _text(77), None, None, None), (103, None, "en", "s0", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    before = _tables()
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id for r in tokens.select("doc_id").distinct().collect()}
    # The changed last line of the near copy is its own.
    assert found <= {*range(40), 101, None} and len(found) > 30
    words = {w for _, text, *_ in rows for w in (text or "").split()}
    assert {w for r in decode_texts(tokens).collect() for w in r.text.split()} <= words
    assert _tables() - before <= {"pipeline"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_pipeline_on_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_of_each_group(spark):
    """Repeated rows, copies and near copies leave one row; texts without words all stay."""
    rows = [(i, _text(i), "en", "s", 1) for i in range(5)] + [(2, _text(2), "en", "s", 1)] * 3
    rows += [(None, _text(3), "en", "s", 1), (9, _text(4, 60) + " end", "en", "s", 1), (None, _text(8), "en", "s", 1)]
    rows += [(20, None, "en", "s", 1), (20, None, "en", "s", 1), (21, " ", "en", "s", 1), (22, " ", "en", "s", 1)]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [
        *((False, i) for i in (0, 1, 2, 3, 4, 20, 20, 21, 22)), (True, 0)
    ]
