"""How far the rates of small groups should be drawn towards the level above them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the level above if groups don't differ by more than chance: their own record then says next to nothing.
NO_DIFFERENCE = 1e6


def prior_documents(groups: DataFrame, *above: str) -> float:
    """The weight, in documents, of the level above when a group's mean is estimated.

    ``groups`` has a row per group with ``n`` documents, the ``total`` of their values and the total of the values'
    ``squares``; the columns ``above`` name the level above, which is the whole table if there are none. The
    weight is the variance within groups over the variance between them, less what small groups differ by
    chance. Where no group has two documents, differences cannot be told from chance.
    """
    n = F.col("n").cast("double")
    levels = groups.groupBy(*above).agg(
        F.count("*").alias("groups"),
        F.sum(n).alias("documents"),
        F.sum("squares").alias("squares"),
        F.sum("total").alias("total"),
        F.sum(F.col("total") * F.col("total") / n).alias("explained"),
        F.sum(n * n).alias("sizes"),
    )
    x = levels.agg(
        F.sum(F.col("squares") - F.col("explained")).alias("within"),
        F.sum(F.col("documents") - F.col("groups")).alias("repeats"),
        F.sum(F.col("explained") - F.col("total") * F.col("total") / F.col("documents")).alias("between"),
        F.sum(F.col("groups") - 1).alias("others"),
        F.sum(F.col("documents") - F.col("sizes") / F.col("documents")).alias("reach"),
    ).first()
    if not x.repeats or not x.reach:
        return NO_DIFFERENCE
    chance = max(0.0, x.within / x.repeats)
    spread = (x.between - x.others * chance) / x.reach
    return min(NO_DIFFERENCE, chance / spread) if spread > 0 else NO_DIFFERENCE
