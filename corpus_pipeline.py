"""From raw documents to the tokens of a training mix.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
stored tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import byte_bpe, line_dedup, mixing, ngram_join, quality_rules
from ledgerspark.llm.common import temporary_tables
from ledgerspark.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts as often as the mix of sources takes them."""
    return mixing.mixed_texts(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mixed texts."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's result is written before the next one reads it, and the stage's own tables are then deleted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = new_run_dir(spark, "llm/pipeline")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
