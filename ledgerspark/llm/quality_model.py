"""Document quality from the text's characters and the record of its site.

A logistic regression on the shares of characters and words gives each document's own evidence. Hosts and
their sections then get expected quality rates by hierarchical empirical Bayes: a section is shrunk
towards its host and a host towards the whole collection, the more so the fewer documents it has and the
less such sites differ beyond chance.
The two are combined as log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import broadcast_if_small, map_rows, stored
from ledgerspark.llm.shrinkage import prior_documents

#: At most so many labelled documents are learned from: those whose hashed ids are smallest.
LABELLED_DOCUMENTS = 10_000
_RIDGE = 1e-6
_STEPS = 12


def text_features(text: str | None) -> np.ndarray:
    """Features of a text: square roots of the shares of its byte values, those above 127 taken together,
    then the share of distinct words and the number of words in two forms, and 1."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.bincount(np.minimum(raw, 128), minlength=129)
    words = (text or "").split()
    n = max(1, len(words))
    return np.concatenate((np.sqrt(counts / max(1, len(raw))), (len(set(words)) / n, np.log(n), 1 / n, 1.0)))


def learn_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_STEPS):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - _RIDGE * len(labels) * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + _RIDGE * len(labels) * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``LABELLED_DOCUMENTS`` documents that have a quality of 0 or 1."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS), "labelled_documents")

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shares = [text_features(x).astype(np.float32).tobytes() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(shares), batch.column("quality")], names=["shares", "quality"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    kind = labels.schema["quality"].dataType.simpleString()
    rows = sorted(map_rows(texts, convert, f"shares binary, quality {kind}").collect())  # sums depend on the order
    features = [np.frombuffer(r.shares, np.float32).astype(float) for r in rows]
    return np.array(features), np.array([r.quality for r in rows], float)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text; one result row per document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Returns ``doc_id``, ``text_score`` (the text's
    own), ``host_rate`` and ``section_rate`` (expected shares of good documents at the ``source`` and at its
    part in the document's ``lang``), ``score`` (all combined, 0 to 1), and ``kept`` (a score of at least
    one half).

    A null or empty text is scored by its lack of characters and never kept; null sources and
    languages are sites of their own; repeated rows each keep their row. Without usable labels every
    text scores one half. Other columns are not read, and an empty table gives an empty result.
    """
    features, quality = labelled_sample(documents, labels)
    weights = learn_weights(features, quality) if len(quality) else np.zeros(133)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shares = np.array([text_features(x) for x in batch.column("text").to_pylist()])
        scores = 1 / (1 + np.exp(-np.clip(shares @ weights, -15, 15)))
        names = ["doc_id", "source", "lang", "empty"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)], names=[*names, "text_score"])

    empty = F.coalesce(F.length("text") == 0, F.lit(True)).alias("empty")
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = map_rows(
        documents.select("doc_id", "source", "lang", empty, "text"),
        convert,
        f"doc_id {kind}, source string, lang string, empty boolean, text_score double",
    )
    rows = stored(rows, "text_scores")

    sections = rows.groupBy("source", "lang").agg(
        F.count("*").alias("n"),
        F.sum("text_score").alias("total"),
        F.sum(F.col("text_score") * F.col("text_score")).alias("squares"),
    )
    sections = stored(sections, "section_scores")
    total, n = sections.agg(F.sum("total"), F.sum("n")).first()
    overall = min(max(total / n, 1e-6), 1 - 1e-6) if n else 0.5
    hosts = sections.groupBy("source").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    among_hosts, among_sections = prior_documents(hosts), prior_documents(sections, "source")
    hosts = hosts.select(
        F.col("source").alias("host"),
        ((F.col("total") + among_hosts * overall) / (F.col("n") + among_hosts)).alias("host_rate"),
    )
    rates = (
        sections.join(hosts, F.col("source").eqNullSafe(F.col("host")))
        .withColumn("section_rate", (F.col("total") + among_sections * F.col("host_rate")) / (F.col("n") + among_sections))
        .select("host", F.col("lang").alias("section"), "host_rate", "section_rate")
    )
    rates = broadcast_if_small(stored(rates, "site_rates"))
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("section_rate")) - _log_odds(F.lit(overall))
    return (
        rows.join(rates, F.col("source").eqNullSafe(F.col("host")) & F.col("lang").eqNullSafe(F.col("section")))
        .withColumn("score", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("empty") & (F.col("score") >= 0.5))
        .select("doc_id", "text_score", "host_rate", "section_rate", "score", "kept")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_documents(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
