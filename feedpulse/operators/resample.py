"""Reproducible resampling: Poisson bootstrap weights and subsamples without replacement.

Random draws never depend on partitioning or task order. They come from NumPy
generators inside ``mapInPandas``: bootstrap weights are seeded by (seed, key,
side, numbers of the units), subsample indices by (seed, key, side, replicate), so reruns and recomputations after a lost executor repeat
exactly the same draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDE_CODES = {"control": 0, "treatment": 1}


def poisson_replicates(units: DataFrame, key: str, replicates: int, seed: int, num: str = "likes",
                       den: str = "views") -> DataFrame:
    """Per key and replicate: weighted ratio of sums of each side, one Poisson(1) weight per unit.

    The weights of c units with equal numbers add up to one Poisson(c) count, so units are grouped by their numbers
    first and each group draws once per replicate. A task adds up what it draws and hands on one row per key, side
    and replicate. Units with zero numerator and denominator add nothing to either sum and are skipped.
    """
    alike = (units.where((F.col(num) != 0) | (F.col(den) != 0))
             .groupBy(key, "side", F.col(num).alias("num"), F.col(den).alias("den")).agg(F.count(F.lit(1)).alias("units")))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, str], np.ndarray] = {}
        for pdf in batches:
            for k, side, n, d, count in zip(pdf[key], pdf["side"], pdf["num"], pdf["den"], pdf["units"]):
                rng = np.random.default_rng([seed, int(k), SIDE_CODES[side], int(n), int(d)])
                weights = rng.poisson(count, replicates)
                total = totals.setdefault((k, side), np.zeros((2, replicates), np.int64))
                total += np.outer([n, d], weights)
        for (k, side), (wn, wd) in totals.items():
            yield pd.DataFrame({key: k, "side": side, "replicate": np.arange(replicates, dtype=np.int32), "wn": wn, "wd": wd})

    weighted = alike.mapInPandas(draw, f"{key} bigint, side string, replicate int, wn bigint, wd bigint")

    def side_sum(col: str, side: str) -> F.Column:
        return F.sum(F.when(F.col("side") == side, F.col(col)))

    sums = weighted.groupBy(key, "replicate").agg(
        side_sum("wn", "control").alias("nc"), side_sum("wd", "control").alias("dc"),
        side_sum("wn", "treatment").alias("nt"), side_sum("wd", "treatment").alias("dt"))
    return sums.select(key, "replicate",
                       F.try_divide(F.col("nc").cast("double"), F.col("dc").cast("double")).alias("ctr_control"),
                       F.try_divide(F.col("nt").cast("double"), F.col("dt").cast("double")).alias("ctr_treatment"))


def dense_index(units: DataFrame, keys: list[str], order_col: str, spread: int = 64) -> DataFrame:
    """Numbers the units of each key 0..G-1 in ``order_col`` order, without one task per key.

    Units are spread over ``spread`` hash slices per key; each slice is
    numbered in its own task and shifted by the broadcast sizes of the slices
    before it.
    """
    sliced = units.withColumn("_slice", F.pmod(F.xxhash64(F.col(order_col)), F.lit(spread)))
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    return (sliced.join(F.broadcast(offsets), [*keys, "_slice"])
            .withColumn("idx", F.col("_offset") + F.row_number().over(local) - 1)
            .drop("_slice", "_offset"))


def _draw(n: int, seed: int, key_col: str):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), 256):
                chunk = pdf.iloc[start:start + 256]
                keys, sides, reps, idx = [], [], [], []
                for key, side, size, rep in zip(chunk[key_col], chunk["side"], chunk["size"], chunk["replicate"]):
                    size = int(size)
                    if size <= n:
                        drawn = np.arange(size, dtype=np.int64)
                    else:
                        rng = np.random.default_rng([seed, int(key), SIDE_CODES[side], int(rep)])
                        drawn = rng.choice(size, n, replace=False).astype(np.int64)
                    idx.append(drawn)
                    keys.append(np.full(len(drawn), int(key), dtype=np.int64))
                    sides.append(np.full(len(drawn), side, dtype=object))
                    reps.append(np.full(len(drawn), int(rep), dtype=np.int32))
                if idx:
                    yield pd.DataFrame({key_col: np.concatenate(keys), "side": np.concatenate(sides),
                                        "replicate": np.concatenate(reps), "idx": np.concatenate(idx)})
    return draw


def subsample_draws(sizes: DataFrame, key_col: str, replicates: int, n: int, seed: int,
                    partitions: int | None = None) -> DataFrame:
    """Indices of ``n`` units drawn without replacement per (key, side, replicate).

    ``sizes`` holds (key_col, side, size). A side with ``n`` or fewer units is
    used whole. Replicates are spread over partitions; each draw is seeded by
    its own (seed, key, side, replicate).
    """
    spark = sizes.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = (sizes.select(key_col, "side", "size",
                         F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
            .repartition(parts, "replicate"))
    schema = f"{key_col} bigint, side string, replicate int, idx bigint"
    return plan.mapInPandas(_draw(n, seed, key_col), schema)
