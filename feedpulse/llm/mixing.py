"""Mixing sources to target weights by repeating and sampling whole documents.

Sizes are summed per source; a source's repetition rate is its target over its size. Every document is
emitted floor(rate) times, plus once more with a probability equal to the rate's fraction, decided by a
hash of the document and a seed. So no document moves between tasks and reruns agree.

One long document can carry a source's total away from its target. Therefore several seeds are tried in one
aggregate over the document sizes, and each source uses the seed whose total comes nearest to its target.

A NULL text has size 0 and a NULL source is a source of its own, ordered last. Repeated rows with equal ids
share their fate. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedpulse.llm.frames import broadcast_if_small, checkpointed, read_documents

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 64
_WORD_START = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"


def word_count(column: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(_WORD_START)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size and target.

    Sources in order of their names take the weights in turn. Targets share ``total_share`` of all sizes by weight,
    but none exceeds ``max_repeats`` times its source. Sharing the excess again until no target is above
    its bound equals one common level per unit of weight; sources are filled in the order in which they reach their bound.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    bound = max_repeats * F.col("source_size")
    by_level = W.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    filled = (
        weighted.withColumn("before", F.coalesce(F.sum(bound).over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (total_share * F.sum("source_size").over(everything) - F.col("before")) / F.col("open_weight"))
        .withColumn("is_open", F.col("level") * F.col("weight") <= bound)
        .withColumn("final_level", F.min(F.when(F.col("is_open"), F.struct(bound / F.col("weight"), "level"))).over(everything)["level"])
    )
    target = F.least(bound.cast("double"), F.coalesce("final_level", F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) from the document's id and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return (F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), seed), 11) / F.lit(float(1 << 53)))


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """Per source: source_size, target, rate and the seed of its draws. ``sizes`` has doc_id, source and size."""
    targets = source_targets(sizes).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    targets = checkpointed(targets)
    fraction = F.col("rate") - F.floor("rate")
    right = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    sums = [F.sum(F.when(_draw(k) < fraction, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    drawn = (
        sizes.join(right, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(*sums)
        .withColumnRenamed("of", "drawn_source"))
    joined = targets.join(drawn, F.col("source").eqNullSafe(F.col("drawn_source")))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{k}") - wanted).alias("gap"), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return checkpointed(joined.select("source", "source_size", "target", "rate", best["seed"].alias("seed")))


def copies() -> Column:
    """How often the mix takes a document, from the plan's rate and seed."""
    return (F.floor("rate") + (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")).cast("long")


def _with_plan(frame: DataFrame, plan: DataFrame) -> DataFrame:
    renamed = broadcast_if_small(plan.withColumnRenamed("source", "__source"))
    return frame.join(renamed, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (the words that the mix takes from it) and copies."""
    sizes = checkpointed(docs.select("doc_id", "source", word_count().alias("size")))
    planned = _with_plan(sizes, mixing_plan(sizes)).withColumn("copies", copies())
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns unchanged."""
    sizes = checkpointed(docs.select("doc_id", "source", word_count().alias("size")))
    plan = mixing_plan(sizes).select("source", F.struct("rate", "seed").alias("__plan"))
    planned = _with_plan(docs, plan)
    rate, seed = F.col("__plan.rate"), F.col("__plan.seed")
    times = (F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("int")).cast("int")
    return planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).drop("__copy", "__plan")


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents to the source weights and tells what the mix takes from each."""
    return document_shares(read_documents(spark, data_dir))
