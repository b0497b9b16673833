"""Exact quantiles per key, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.two_sample import mid_ranks


def exact_quantiles(values: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` per key, one column per entry of ``probs``, by linear interpolation at position (n - 1) * q.

    Equal values are counted first. The distinct ones are cut into ranges and ranked within each, so no task holds a group. The
    order statistics on either side of a position are then picked by rank. NULL values don't count.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy(*keys).agg(F.sum("c").alias("_size"))
    ranked = mid_ranks(counts, keys).select(*keys, "value", "c", "below").join(sizes, keys)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("c")), F.col("value")))

    def place(q: float) -> Column:
        return (F.col("_size") - 1) * F.lit(q)

    picked = ranked.groupBy(*keys).agg(*[
        side for name, q in probs.items() for side in (
            at(F.floor(place(q))).alias(f"_{name}_low"), at(F.ceil(place(q))).alias(f"_{name}_high"),
            F.max(place(q) - F.floor(place(q))).alias(f"_{name}_share"))])
    return picked.select(*keys, *[
        (F.col(f"_{name}_low") + (F.col(f"_{name}_high") - F.col(f"_{name}_low")) * F.col(f"_{name}_share")).alias(name) for name in probs])
