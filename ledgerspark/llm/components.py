"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored


def components(links: DataFrame, job: str) -> DataFrame:
    """The smallest node that each linked node can reach, as rows ``(node, component)``.

    ``links`` has two columns of node numbers. Nodes without links to others do not occur in the
    result, and an empty table gives an empty result. Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node nearby; rounds end when nothing
    changes, after about the logarithm of the longest path. Only counts and checksums reach the
    driver.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    state, pairs = None, stored(pairs, job)
    while True:
        seen = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        pairs = stored(
            larger.join(low, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .where("u <> v")
            .distinct(),
            job,
        )
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct()
    )
