"""Stored intermediates, size-checked broadcasts and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import new_run_dir

#: A table of ids and numbers is broadcast up to so many rows (a few dozen MB); beyond, it is shuffled.
BROADCAST_ROWS = 300_000
#: Python reads so many texts at a time, which bounds a worker's memory.
TEXTS_AT_ONCE = 1000


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes within this block once the block ends.

    A result that reads them must be written within the block, outside of ``stored``.
    """
    token = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(token)
        jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and return the written table.

    The lineage ends there, so a lost executor costs only the tasks that it was running.
    """
    path = new_run_dir(df.sparkSession, f"llm/{job}")
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast of a stored table whose counted rows are within the bound."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def map_rows(
    df: DataFrame, convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``convert`` to slices of at most ``TEXTS_AT_ONCE`` rows, in Arrow form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield from convert(batch.slice(at, TEXTS_AT_ONCE))

    return df.mapInArrow(run, schema)


def lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    """An Arrow list column with one NumPy array per row."""
    values = np.concatenate(arrays) if arrays else np.empty(0, kind)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.array(values.view(kind)))
