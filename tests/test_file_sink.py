"""Files written from chunks: whole files after a success, none after a failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.session import new_run_dir
from ledgerspark.sources.file_sink import open_store, write_chunks, written_files


def _chunks(spark, n: int):
    rows = spark.range(n).repartition(4, (F.col("id") / 5).cast("int")).sortWithinPartitions("id")
    name = F.concat(F.lit("file"), (F.col("id") / 5).cast("int"), F.lit(".zst"))
    return rows.select(name.alias("file_name"), F.encode(F.concat("id", F.lit("\n")), "UTF-8").alias("content"))


def test_chunks_of_a_file_follow_one_another(spark):
    root = new_run_dir(spark, "test_chunks")
    write_chunks(_chunks(spark, 50), root)
    found = {}
    for row in written_files(spark, root).collect():
        store, path = open_store(row.path)
        with store.open_input_file(path) as file:
            found[os.path.basename(path)] = file.read().decode()
    assert found == {f"file{i}.zst": "".join(f"{5 * i + k}\n" for k in range(5)) for i in range(10)}


def test_failed_job_leaves_no_file(spark):
    root = new_run_dir(spark, "test_chunks")
    failing = _chunks(spark, 50).withColumn(
        "content", F.when(F.col("file_name") == "file7.zst", F.raise_error(F.lit("made to fail")).cast("binary")).otherwise(F.col("content"))
    )
    with pytest.raises(Exception, match="made to fail"):
        write_chunks(failing, root)
    path = open_store(root)[1]
    assert [f for _, _, files in os.walk(path) for f in files] == []


def test_split_file_is_an_error(spark):
    rows = [("a", b"1"), ("b", b"2"), ("a", b"3")]
    chunks = spark.createDataFrame(rows, "file_name string, content binary").coalesce(1)
    with pytest.raises(Exception, match="do not follow one another"):
        write_chunks(chunks, new_run_dir(spark, "test_chunks"))
