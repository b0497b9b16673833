"""User counts of the approximate stream, combined from several batches, against exact counts."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from feedpulse.streaming.intervals import merge_parts, reduce_batch, totals


@pytest.mark.parametrize("n", [0, 1, 7, 100, 4096, 4097, 30000, 200000])
def test_sketch_within_five_percent(spark, n):
    users = spark.range(n + 1).select(
        F.timestamp_seconds(F.lit(0)).alias("bucket"), F.col("id").alias("uid"), F.lit(0).alias("v"), F.lit(0).alias("l"),
        (F.col("id") == n).cast("int").alias("m"))
    batches = [users.where(F.col("uid") % 3 == k) for k in range(3)] + [users.where((F.col("uid") < n // 3) & (F.col("m") == 0))]
    parts = reduce(lambda a, b: a.unionByName(b), [reduce_batch(batch, approx=True).withColumn("changed", F.lit(0)) for batch in batches])
    row = totals(merge_parts(parts, approx=True), approx=True).first()
    assert row["users_feed"] == pytest.approx(n, rel=0.05)
    assert (row["users_messenger"], row["messages"]) == (1, 1)
