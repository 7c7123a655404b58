"""Near-duplicate vectors: random-hyperplane hashing in several tables, then exact cosines.

Equal vectors are one class from the start. A class falls into one bucket per table by the signs of
its products with random vectors; large buckets are dealt out as pairs of blocks. All cosines of a
bucket are computed in its task, and what leaves the task is only each vector's number of links and
its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored
from ledgerspark.llm.components import components

LEAST_COSINE = 0.9
#: Share of pairs at the least cosine that may fall into different buckets in every table.
MOST_MISSED = 0.01
#: Mean number of vectors of a bucket, and the most that a task takes from either side.
BUCKET, BLOCK = 256, 2048


def tables_and_bits(classes: int, cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """How many tables and bits keep buckets small and miss few similar pairs."""
    bits = max(4, round(log2(max(1, classes) / BUCKET)) if classes else 4)
    agree = (1 - np.arccos(cosine) / np.pi) ** bits
    return int(np.ceil(log(MOST_MISSED) / log(1 - agree))), bits


def _hasher(tables: int, bits: int) -> Callable:
    def buckets(frames):
        for frame in frames:
            out = [np.empty(0)] * len(frame)
            sizes = frame["vector"].map(len)
            for size in sizes.unique():
                planes = np.random.Generator(np.random.PCG64(size)).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                signs = np.stack(frame["vector"].iloc[rows].to_numpy()) @ planes > 0
                codes = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                for row, code in zip(rows, codes):
                    out[row] = code
            yield frame.assign(codes=out)

    return buckets


def _link_bucket(least: float) -> Callable:
    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        table, _, left, right = (int(x) for x in key)
        frame = frame.sort_values("node")
        own = frame["block"].to_numpy()
        vectors, codes = np.stack(frame["vector"].to_numpy()).astype(float), np.stack(frame["codes"].to_numpy())
        vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
        near = vectors[a] @ vectors[b].T >= least
        near &= a[:, None] < b if left == right else True
        i, j = (side[x] for side, x in zip((a, b), np.nonzero(near)))
        # A pair that already met in an earlier table was counted there.
        new = np.ones(len(i), dtype=bool)
        for earlier in range(table):
            new &= codes[i, earlier] != codes[j, earlier]
        i, j = i[new], j[new]
        node, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        group = np.arange(len(node))
        while len(i):
            low = np.minimum(group[i], group[j])
            before = group.copy()
            np.minimum.at(group, i, low)
            np.minimum.at(group, j, low)
            group = group[group]
            if (group == before).all():
                break
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found].astype("int64"), "other": node[group[found]]})

    return link


def similar_vectors(embeddings: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between the vectors of ``embeddings`` (``vec_id``, ``embedding``) with a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id``
    (the smallest ``vec_id`` that links connect it with, its own included) and ``kept`` (whether it is that
    one). Cosines are exact, in double precision; a pair at the least cosine is missed with a
    probability of about ``MOST_MISSED``, closer ones far more rarely.

    A vector that is null, empty or all zeros, or that holds null or non-finite components, has no
    links. Only vectors of equal length are compared. Repeated rows are vectors of their own; a null
    ``vec_id`` is ignored when the smallest is taken, and such a row isn't kept. An empty table gives
    an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    infinite = (float("inf"), float("-inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & ~x.isin(*infinite)) & F.exists(vector, lambda x: x != 0)
    rows = stored(
        embeddings.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding"), "vectors"
    )
    classes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.any_value(vector).alias("vector")
    )
    classes = stored(classes, "vector_classes")
    tables, bits = tables_and_bits(classes.count(), cosine)
    hashed = classes.select("node", "copies", "vector").mapInPandas(
        _hasher(tables, bits), "node long, copies long, vector array<double>, codes array<int>"
    )
    hashed = stored(hashed, "hashed_vectors")

    place = F.posexplode("codes").alias("table", "code")
    sizes = hashed.select(place, F.size("vector").alias("length")).groupBy("table", "code", "length").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = stored(sizes.where("n > 1").withColumn("blocks", blocks).drop("n"), "bucket_sizes")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        hashed.select("*", place, F.size("vector").alias("length"))
        .join(sizes, ["table", "code", "length"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .withColumn("bucket", F.xxhash64("code", "length"))
    )
    linked = placed.groupBy("table", "bucket", "left", "right").applyInPandas(
        _link_bucket(cosine), "node long, links long, other long"
    )
    linked = stored(linked, "vector_links")
    groups = components(linked.select("node", "other"), "vector_components")

    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        classes.select("node", "copies", "first_id")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(classes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicates among all stored vectors."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
