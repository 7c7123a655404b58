"""Previous-row lookups within a scope, without sorting a whole scope in one task.

A plain ``lag`` over ``Window.partitionBy(scope)`` puts every row of a scope
into one task; a user holding a large share of the ledger would then be sorted
on one core. Here the window is partitioned by (scope, time bucket) instead, so
a hot scope is spread over as many tasks as it has buckets. The first row of
each bucket takes its predecessor from the last row of the previous non-empty
bucket, found on a small per-bucket table (one row per scope and bucket).
The result is exactly that of the single-partition ``lag``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def split_by_size(df: DataFrame, keys: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """The rows of scopes with up to ``most`` rows, which one task can hold, and those of larger scopes.

    Rows with a null key count among the latter.
    """
    # At most one scope in ``most`` rows is large, so the list of them is short.
    unknown = reduce(or_, [F.col(k).isNull() for k in keys])
    large = df.groupBy(*keys).agg(F.count("*").alias("_rows")).where((F.col("_rows") > most) | unknown)
    large = F.broadcast(large.select(*[F.col(k).alias(f"_{k}") for k in keys]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return df.join(large, same, "left_anti"), df.join(large, same, "left_semi")


def with_previous(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    time_col: str,
    bucket_us: int = HOUR_US,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>`` for each carried column: its value on the previous row.

    Rows are ordered by ``order_cols`` within ``partition_cols``; ``order_cols``
    must start with ``time_col``, which must be non-null, as must the partition
    columns. The first row of a partition gets nulls.

    ``bucket_us`` bounds the work of one task: with hour buckets, a user
    holding a third of a 100 TB ledger over two years puts about 2 GB in a
    task, while the stitching table keeps at most one row per scope and hour.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    keys = partition_cols + ["_bucket"]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    lagged = b.withColumn("_first", F.row_number().over(w) == 1)
    for c in carry_cols:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(w))

    if carry_cols == [time_col] and order_cols == [time_col]:
        # The last row's time is simply the bucket's latest time: a hash aggregate.
        last_value = F.struct(F.max(time_col).alias(time_col))
    else:
        last_value = F.max_by(F.struct(*carry_cols), F.struct(*order_cols))
    last = b.groupBy(*keys).agg(last_value.alias("_last"))
    wb = Window.partitionBy(*partition_cols).orderBy("_bucket")
    carry = last.select(*keys, F.lag("_last").over(wb).alias("_carry"))

    joined = lagged.join(carry, keys, "left")
    out_cols: list[Column] = [F.col(c) for c in df.columns]
    for c in carry_cols:
        out_cols.append(
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
        )
    return joined.select(*out_cols)
