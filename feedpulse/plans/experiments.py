"""Experiment analysis over the registry of user splits.

The unit table holds one row per experiment, group and user with likes,
views and CTR over the experiment's period. It is built with one equi-join
of the feed against a broadcast table of (experiment, group, day) rows - the
registry is a handful of rows, its size is checked before broadcasting - and
one aggregate per unit. Every test then runs for all experiments in one
plan, keyed by ``exp_id``; nothing is collected per experiment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import is_like, is_view, on_days, ratio, utc_day
from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.stats import chi_squared_upper_tail
from feedpulse.operators.quantiles import exact_quantiles
from feedpulse.operators.resample import dense_index, poisson_replicates, subsample_draws
from feedpulse.operators.two_sample import CONTROL, TREATMENT, mann_whitney, side_moments, welch_from_moments, \
    welch_test
from feedpulse.operators.users import latest_value
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import write_table
from feedpulse.sources.tables import Logs

SEED = 20240
BROADCAST_MAX_ROWS = 1_000_000

KEY = ["exp_id"]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it is at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def experiment_days(experiments: DataFrame) -> DataFrame:
    """(exp_id, side, exp_group, event_date) for every group and day of every experiment."""
    sides = experiments.select(
        "exp_id", "first_day", "last_day",
        F.explode(F.array(F.struct(F.lit(CONTROL).alias("side"), F.col("control_group").alias("exp_group")),
                          F.struct(F.lit(TREATMENT).alias("side"), F.col("treatment_group").alias("exp_group"))))
        .alias("g"))
    return sides.select("exp_id", "g.side", "g.exp_group",
                        F.explode(F.sequence("first_day", "last_day")).alias("event_date"))


def period_bounds(experiments: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest first day and latest last day of the registry, to bound the feed scan."""
    row = experiments.agg(F.min("first_day"), F.max("last_day")).first()
    return row[0], row[1]


def unit_rows(feed: DataFrame, experiments: DataFrame, *columns: str) -> DataFrame:
    """Feed rows of each experiment's groups and period, with view and like flags (NULL exp_group ignored)."""
    lo, hi = period_bounds(experiments)
    days = broadcast_if_small(experiment_days(experiments))
    rows = (on_days(feed, lo, hi).where(F.col("exp_group").isNotNull())
            .select(utc_day("ts").alias("event_date"), "exp_group", "user_id",
                    is_view().cast("int").alias("v"), is_like().cast("int").alias("l"), *columns))
    return rows.join(days, ["exp_group", "event_date"])


def user_ctr_units(feed: DataFrame, experiments: DataFrame, kind: str | None = None) -> DataFrame:
    """Per experiment, group and user: likes, views and CTR over the period."""
    if kind is not None:
        experiments = experiments.where(F.col("kind") == kind)
    return (unit_rows(feed, experiments)
            .groupBy("exp_id", "exp_group", "side", "user_id")
            .agg(F.sum("l").cast("bigint").alias("likes"), F.sum("v").cast("bigint").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def ctr_observations(units: DataFrame) -> DataFrame:
    return units.select("exp_id", "side", F.col("ctr").alias("value"))


def registry_groups(experiments: DataFrame) -> DataFrame:
    """(exp_id, side, exp_group): the control and treatment group of every experiment, with or without users."""
    return experiments.select("exp_id", F.inline(F.array(
        F.struct(F.lit(CONTROL).alias("side"), F.col("control_group").alias("exp_group")),
        F.struct(F.lit(TREATMENT).alias("side"), F.col("treatment_group").alias("exp_group")))))


GROUP = ["exp_id", "exp_group"]
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 20


def describe_values(values: DataFrame, keys: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """n, mean, std, min, quartiles and max of ``value`` per key; NULL values don't count.

    The approximate quartiles have a rank error of 1/accuracy.
    """
    valued = values.where(F.col("value").isNotNull())
    base = valued.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                     F.min("value").alias("min"), F.max("value").alias("max"))
    if exact:
        quartiles = exact_quantiles(valued, keys, QUARTILES)
    else:
        found = valued.groupBy(*keys).agg(F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias("q"))
        quartiles = found.select(*keys, *[F.col("q")[k].alias(name) for k, name in enumerate(QUARTILES)])
    return base.join(quartiles, keys).select(*keys, "n", "mean", "std", "min", *QUARTILES, "max")


def describe_groups(units: DataFrame, experiments: DataFrame, exact: bool = True) -> DataFrame:
    """Users and the summary of their CTR for every experiment group, also for one without users."""
    users = units.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("users"))
    found = describe_values(units.select(*GROUP, F.col("ctr").alias("value")), GROUP, exact)
    return (registry_groups(experiments).drop("side").join(users, GROUP, "left").join(found, GROUP, "left")
            .fillna(0, subset=["users", "n"]))


def histogram(values: DataFrame, groups: DataFrame, span: DataFrame, keys: list[str], count: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of ``value`` in equal-width bins from ``lo`` to ``hi``, for every row of ``groups`` and bin.

    ``span`` has one row per ``keys``, whose groups share their edges. The first bin also takes lower values and the last one higher
    values. If both edges are equal, all values fall in the first bin. Without a span, edges are NULL and counts 0.
    """
    def edge(k: F.Column) -> F.Column:
        return F.col("lo") + k * (F.col("hi") - F.col("lo")) / bins

    above = F.lit(1) + sum((F.col("value") >= edge(F.lit(k))).cast("int") for k in range(1, bins))
    binned = (values.where(F.col("value").isNotNull()).join(F.broadcast(span), keys)
              .groupBy(*groups.columns, F.when(F.col("hi") == F.col("lo"), 1).otherwise(above).alias("bin")).agg(F.count(F.lit(1)).alias(count)))
    grid = groups.join(span, keys, "left").withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    upper = F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin")))
    return grid.join(binned, [*groups.columns, "bin"], "left").select(
        *groups.columns, "bin", edge(F.col("bin") - 1).alias("lower"), upper.alias("upper"), F.coalesce(count, F.lit(0)).alias(count))


def ctr_histogram(units: DataFrame, experiments: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bin counts of user CTR for every experiment group, on edges from the least to the highest CTR of both groups."""
    span = units.groupBy("exp_id").agg(F.min("ctr").alias("lo"), F.max("ctr").alias("hi"))
    return histogram(units.select(*GROUP, F.col("ctr").alias("value")), registry_groups(experiments).drop("side"), span, KEY, "users", bins)


def group_global_ctr(units: DataFrame) -> DataFrame:
    """Pooled CTR per experiment group: sum of likes over sum of views."""
    return (units.groupBy("exp_id", "exp_group", "side")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("global_ctr", ratio("likes", "views")))


def with_registry_rows(tests: DataFrame, experiments: DataFrame, zero_cols: list[str]) -> DataFrame:
    """One row per experiment of the registry, counts 0 where an experiment has no observations."""
    return experiments.select("exp_id").join(tests, "exp_id", "left").fillna(0, subset=zero_cols)


def with_every_replicate(results: DataFrame, experiments: DataFrame, replicates: int) -> DataFrame:
    """One row per experiment of the registry and replicate, NULL where an experiment has no users."""
    grid = experiments.select("exp_id", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    return grid.join(results, ["exp_id", "replicate"], "left").select(*results.columns)


def welch_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    return with_registry_rows(welch_test(ctr_observations(units), KEY), experiments, ["n_control", "n_treatment"])


def mann_whitney_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    return with_registry_rows(mann_whitney(ctr_observations(units), KEY), experiments, ["n_control", "n_treatment"])


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha*g) / (views + alpha), g the pooled CTR of the unit's own group."""
    g = group_global_ctr(units).select("exp_id", "exp_group", F.col("global_ctr").alias("g"))
    return (units.join(F.broadcast(g), ["exp_id", "exp_group"])
            .withColumn("smoothed", (F.col("likes") + alpha * F.col("g")) / (F.col("views") + alpha)))


def smoothed_ctr_test(units: DataFrame, experiments: DataFrame, alpha: float = 5.0) -> DataFrame:
    obs = smoothed_ctr(units, alpha).select("exp_id", "side", F.col("smoothed").alias("value"))
    return with_registry_rows(welch_test(obs, KEY), experiments, ["n_control", "n_treatment"])


def linearized_likes(units: DataFrame) -> DataFrame:
    """likes - g_c * views, g_c the pooled CTR of the experiment's control group."""
    g = (group_global_ctr(units).where(F.col("side") == CONTROL)
         .select("exp_id", F.col("global_ctr").alias("g_control")))
    return (units.join(F.broadcast(g), "exp_id", "left")
            .withColumn("linearized", F.col("likes") - F.col("g_control") * F.col("views")))


def linearized_likes_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    obs = linearized_likes(units).select("exp_id", "side", F.col("linearized").alias("value"))
    return with_registry_rows(welch_test(obs, KEY), experiments, ["n_control", "n_treatment"])


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Pooled CTR per experiment group and stable hash bucket of users."""
    return (units.withColumn("bucket", hash_bucket(F.col("user_id"), buckets))
            .groupBy("exp_id", "exp_group", "side", "bucket")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def bucket_tests(units: DataFrame, experiments: DataFrame, buckets: int = 50) -> DataFrame:
    """Welch and rank-sum tests with buckets of users as the observations."""
    obs = bucket_ctr(units, buckets).select("exp_id", "side", F.col("bucket_ctr").alias("value"))
    w = welch_test(obs, KEY).withColumnRenamed("p_value", "welch_p")
    mw = mann_whitney(obs, KEY).select("exp_id", "u", "z", F.col("p_value").alias("mw_p"))
    return with_registry_rows(w.join(mw, "exp_id", "left"), experiments, ["n_control", "n_treatment"]).select(
        "exp_id", "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df", "welch_p", "u", "z",
        "mw_p")


def smoothed_ctr_rank_test(units: DataFrame, experiments: DataFrame, alpha: float = 5.0) -> DataFrame:
    obs = smoothed_ctr(units, alpha).select("exp_id", "side", F.col("smoothed").alias("value"))
    return with_registry_rows(mann_whitney(obs, KEY), experiments, ["n_control", "n_treatment"])


def metric_values(units: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """(exp_id, exp_group, metric, value) of metrics per user, and of CTR per bucket of users."""
    sources = {"linearized_likes": lambda: (linearized_likes(units), "linearized"), "smoothed_ctr": lambda: (smoothed_ctr(units), "smoothed"),
               "bucket_ctr": lambda: (bucket_ctr(units), "bucket_ctr")}
    parts = [(frame.select(*GROUP, F.lit(metric).alias("metric"), F.col(column).alias("value")))
             for metric in metrics for frame, column in [sources[metric]()]]
    return reduce(DataFrame.unionByName, parts)


def metric_groups(experiments: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    return registry_groups(experiments).select(*GROUP, F.explode(F.array(*map(F.lit, metrics))).alias("metric"))


def describe_experiment_metrics(units: DataFrame, experiments: DataFrame, metrics: tuple[str, ...] = ("smoothed_ctr", "bucket_ctr")) -> DataFrame:
    """Summary of each metric for every experiment group, also for one without users."""
    keys = [*GROUP, "metric"]
    found = describe_values(metric_values(units, metrics), keys)
    return metric_groups(experiments, metrics).join(found, keys, "left").fillna(0, subset=["n"])


def experiment_histograms(units: DataFrame, experiments: DataFrame,
                          metrics: tuple[str, ...] = ("linearized_likes", "smoothed_ctr", "bucket_ctr")) -> DataFrame:
    """Histograms of each metric for every experiment group, both groups on edges from their common 1% to 99% quantile."""
    keys, values = ["exp_id", "metric"], metric_values(units, metrics)
    span = exact_quantiles(values.drop("exp_group"), keys, {"lo": 0.01, "hi": 0.99})
    return histogram(values, metric_groups(experiments, metrics), span, keys, "observations")


def resampling_histograms(replicas: DataFrame, pvalues: DataFrame, experiments: DataFrame) -> DataFrame:
    """Histograms of bootstrapped CTR per side, of the difference between sides, and of A/A p-values.

    ``replicas`` has ctr_control and ctr_treatment per replicate, ``pvalues`` has p_value. Edges go from the least to the highest value,
    those of p-values from 0 to 1.
    """
    keys, groups = ["exp_id", "distribution"], ["exp_id", "distribution", "side"]

    def rows(frame: DataFrame, distribution: str, side: str, value: F.Column) -> DataFrame:
        return frame.select("exp_id", F.lit(distribution).alias("distribution"), F.lit(side).alias("side"), value.alias("value"))

    values = reduce(DataFrame.unionByName, [
        *[rows(replicas, "bootstrap_ctr", side, F.col(f"ctr_{side}")) for side in (CONTROL, TREATMENT)],
        rows(replicas, "bootstrap_difference", "both", F.col("ctr_treatment") - F.col("ctr_control")),
        rows(pvalues, "aa_pvalue", "both", F.col("p_value"))])
    wanted = F.when(F.col("kind") == "ab", F.array(*[F.struct(F.lit(d).alias("distribution"), F.lit(side).alias("side")) for d, side in (
        ("bootstrap_ctr", CONTROL), ("bootstrap_ctr", TREATMENT), ("bootstrap_difference", "both"))])).when(
        F.col("kind") == "aa", F.array(F.struct(F.lit("aa_pvalue").alias("distribution"), F.lit("both").alias("side"))))
    every = experiments.select("exp_id", F.inline(wanted))
    found = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    is_p = F.col("distribution") == "aa_pvalue"
    span = every.select(*keys).distinct().join(found, keys, "left").select(
        *keys, F.when(is_p, 0.0).otherwise(F.col("lo")).alias("lo"), F.when(is_p, 1.0).otherwise(F.col("hi")).alias("hi"))
    return histogram(values, every, span, keys, "replicates").select(*groups, "bin", "lower", "upper", "replicates")


SEGMENT_DIMENSIONS = ("gender", "age", "os", "source", "country", "city")


def unit_attributes(feed: DataFrame, experiments: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """The unit table with each user's latest known attributes in the group and period, as text; 'unknown' without any."""
    latest = [F.coalesce(latest_value(d).cast("string"), F.lit("unknown")).alias(d) for d in dimensions]
    return unit_rows(feed, experiments, "ts", *dimensions).groupBy("exp_id", "exp_group", "side", "user_id").agg(
        F.sum("l").alias("likes"), F.sum("v").alias("views"), *latest).withColumn("ctr", ratio("likes", "views"))


def adjusted_p_values(tests: DataFrame, key: str) -> DataFrame:
    """Adds ``p_adjusted``: p-values corrected for testing many at once, by the false-discovery rate over all tests of a key.

    It is the least p * m / (number of p-values up to p) over all p from the test's own upwards; m counts the tests with a p-value.
    """
    same = Window.partitionBy(key)
    upwards = same.orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    upto = same.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = tests.withColumn("_scaled", F.col("p_value") * F.count("p_value").over(same) / F.count("p_value").over(upto))
    return scaled.withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.min("_scaled").over(upwards))).drop("_scaled")


def experiment_segment_effects(feed: DataFrame, experiments: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """CTR of treatment against control within every value of every user attribute, with p-values corrected per experiment."""
    units = unit_attributes(feed, experiments.where("kind = 'ab'"), dimensions)
    segments = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in dimensions]))
    obs = units.select("exp_id", "side", F.col("ctr").alias("value"), segments)
    keys = ["exp_id", "dimension", "dimension_value"]
    # A segment stays in the report if none of its users has a CTR.
    tests = welch_from_moments(side_moments(obs, keys, keep_empty=True), keys)
    return adjusted_p_values(tests, "exp_id").select(*keys, "n_control", "n_treatment", "mean_control", "mean_treatment", "p_value", "p_adjusted")


def split_balance(feed: DataFrame, experiments: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Per experiment and user attribute: do both sides have the same make-up, by a chi-squared test? A last row, 'size', tests for equal sides.

    A user's latest known value on the side's own rows counts; users without one form a group of their own. Users of both sides count on each.
    """
    sides = {"c": F.col("side") == CONTROL, "t": F.col("side") == TREATMENT}
    of_side = [F.max(F.when(on & F.col(d).isNotNull(), F.struct("ts", d)))[d].cast("string").alias(f"{s}_{d}")
               for s, on in sides.items() for d in dimensions]
    users = unit_rows(feed, experiments, "ts", *dimensions).groupBy("exp_id", "user_id").agg(
        *[F.max(on.cast("int")).alias(s) for s, on in sides.items()], *of_side)

    def cell(dimension: str, value: F.Column, c: F.Column, t: F.Column) -> F.Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), c.alias("c"), t.alias("t"))

    none, nobody = F.lit(None).cast("string"), F.lit(0)
    cells = [cell(d, F.col(f"c_{d}"), F.col("c"), nobody) for d in dimensions] + [cell(d, F.col(f"t_{d}"), nobody, F.col("t")) for d in dimensions]
    dealt = users.select("exp_id", (F.col("c") * F.col("t")).alias("both"), F.inline(F.array(*cells, cell("size", none, F.col("c"), F.col("t")))))
    counts = dealt.where("c + t > 0").groupBy("exp_id", "dimension", "value").agg(*[F.sum(name).alias(name) for name in ("c", "t", "both")])
    whole = Window.partitionBy("exp_id", "dimension")
    counts = counts.withColumns({"n_control": F.sum("c").over(whole), "n_treatment": F.sum("t").over(whole)})
    share = (F.col("c") + F.col("t")) / (F.col("n_control") + F.col("n_treatment"))
    off = [F.try_divide((F.col(o) - F.col(n) * share) ** 2, F.col(n) * share) for o, n in (("c", "n_control"), ("t", "n_treatment"))]
    tested = counts.withColumn("off", off[0] + off[1]).groupBy("exp_id", "dimension", "n_control", "n_treatment").agg(
        F.sum("off").alias("chi2"), (F.count(F.lit(1)) - 1).cast("int").alias("df"), F.sum("both").alias("both"))
    by_size = F.col("dimension") == "size"
    tested = tested.withColumn("chi2", F.when(by_size, (F.col("n_control") - F.col("n_treatment")) ** 2 / (F.col("n_control") + F.col("n_treatment"))).when(
        (F.col("df") > 0) & (F.col("n_control") > 0) & (F.col("n_treatment") > 0), F.col("chi2")))
    tested = tested.withColumn("df", F.when(F.col("chi2").isNotNull(), F.when(by_size, 1).otherwise(F.col("df"))))
    both = F.max(F.when(by_size, F.col("both"))).over(Window.partitionBy("exp_id"))
    tested = tested.withColumn("n_both", both).drop("both")
    every = experiments.select("exp_id", F.explode(F.array(*map(F.lit, (*dimensions, "size")))).alias("dimension"))
    filled = every.join(tested, ["exp_id", "dimension"], "left").fillna(0, subset=["n_control", "n_treatment", "n_both"])
    return filled.select("exp_id", "dimension", "n_control", "n_treatment", "n_both", "chi2", "df",
                         chi_squared_upper_tail(F.col("chi2"), F.col("df")).alias("p_value"))


def poisson_bootstrap_ctr(units: DataFrame, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Per experiment and replicate: pooled CTR of each side with Poisson(1) user weights."""
    return poisson_replicates(units, "exp_id", replicates, seed)


def bootstrap_ctr_difference(replicas: DataFrame) -> DataFrame:
    """Interval and side shares of treatment-minus-control pooled CTR over replicates."""
    diff = (replicas.where(F.col("ctr_control").isNotNull() & F.col("ctr_treatment").isNotNull())
            .withColumn("diff", F.col("ctr_treatment") - F.col("ctr_control")))
    return diff.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("replicates"), F.avg("diff").alias("mean_diff"),
        F.percentile("diff", 0.025).alias("lower"), F.percentile("diff", 0.975).alias("upper"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"),
        F.avg((F.col("diff") < 0).cast("double")).alias("share_negative"))


def aa_pvalues(units: DataFrame, replicates: int = 10000, n: int = 500, seed: int = SEED) -> DataFrame:
    """Welch p-value of CTR for each replicate pair of ``n``-unit subsamples per experiment.

    Units are numbered per side once; each replicate draws indices without
    replacement and joins them back, so the work is replicates x 2n rows,
    never replicates x users.
    """
    valued = units.where(F.col("ctr").isNotNull()).select("exp_id", "side", "user_id", "ctr")
    indexed = dense_index(valued, ["exp_id", "side"], "user_id")
    sizes = valued.groupBy("exp_id", "side").agg(F.count(F.lit(1)).alias("size"))
    draws = subsample_draws(sizes, "exp_id", replicates, n, seed)
    # the planner cannot size the generated draws, so keep this join a shuffle join
    picked = draws.hint("merge").join(indexed, ["exp_id", "side", "idx"]).select("exp_id", "replicate", "side",
                                                                    F.col("ctr").alias("value"))
    tests = welch_from_moments(side_moments(picked, ["exp_id", "replicate"]), ["exp_id", "replicate"])
    return tests.select("exp_id", "replicate", "n_control", "n_treatment", "p_value")


def aa_split_check(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Percentage of replicate p-values at or below alpha, and their median, per experiment."""
    return pvalues.groupBy("exp_id").agg(
        F.count(F.lit(1)).cast("int").alias("replicates"),
        F.max("n_control").alias("n_used_control"), F.max("n_treatment").alias("n_used_treatment"),
        (100 * F.avg(F.coalesce((F.col("p_value") <= alpha).cast("double"), F.lit(0.0)))).alias("rejection_pct"),
        F.percentile("p_value", 0.5).alias("p_median"))


REPORT_COLUMNS = ["exp_id", "method", "n_control", "n_treatment", "control_value", "treatment_value", "statistic",
                  "p_value"]
METHODS = ["welch_ctr", "mann_whitney_ctr", "welch_smoothed_ctr", "welch_linearized_likes", "welch_bucket_ctr",
           "mann_whitney_bucket_ctr", "bootstrap_ctr"]


def ab_test_report(units: DataFrame, experiments: DataFrame, replicates: int = 2000, seed: int = SEED,
                   buckets: int = 50) -> DataFrame:
    """All comparisons of every A/B experiment side by side, treatment minus control.

    An experiment without users has its row for each method too, with counts of 0.
    """
    ab = experiments.where(F.col("kind") == "ab")
    ab_units = units.join(F.broadcast(ab.select("exp_id")), "exp_id")

    def welch_rows(df: DataFrame, method: str, p: str = "p_value") -> DataFrame:
        return df.select("exp_id", F.lit(method).alias("method"), "n_control", "n_treatment",
                         F.col("mean_control").alias("control_value"), F.col("mean_treatment").alias("treatment_value"),
                         F.col("t").alias("statistic"), F.col(p).alias("p_value"))

    obs = ctr_observations(ab_units)
    welch = welch_test(obs, KEY)
    mw = mann_whitney(obs, KEY).join(welch.select("exp_id", "mean_control", "mean_treatment"), "exp_id", "left")
    bt = bucket_tests(ab_units, ab, buckets)

    def mw_rows(df: DataFrame, method: str, p: str = "p_value") -> DataFrame:
        return df.select("exp_id", F.lit(method).alias("method"), "n_control", "n_treatment",
                         F.col("mean_control").alias("control_value"), F.col("mean_treatment").alias("treatment_value"),
                         F.col("u").alias("statistic"), F.col(p).alias("p_value"))

    pooled = group_global_ctr(ab_units).groupBy("exp_id").agg(
        F.max(F.when(F.col("side") == CONTROL, F.col("users"))).alias("n_control"),
        F.max(F.when(F.col("side") == TREATMENT, F.col("users"))).alias("n_treatment"),
        F.max(F.when(F.col("side") == CONTROL, F.col("global_ctr"))).alias("control_value"),
        F.max(F.when(F.col("side") == TREATMENT, F.col("global_ctr"))).alias("treatment_value"))
    boot = bootstrap_ctr_difference(poisson_bootstrap_ctr(ab_units, replicates, seed))
    boot_rows = pooled.join(boot, "exp_id", "left").select(
        "exp_id", F.lit("bootstrap_ctr").alias("method"), "n_control", "n_treatment", "control_value",
        "treatment_value", F.col("share_positive").alias("statistic"), F.lit(None).cast("double").alias("p_value"))
    parts = [welch_rows(welch, "welch_ctr"), mw_rows(mw, "mann_whitney_ctr"),
             welch_rows(smoothed_ctr_test(ab_units, ab), "welch_smoothed_ctr"),
             welch_rows(linearized_likes_test(ab_units, ab), "welch_linearized_likes"),
             welch_rows(bt, "welch_bucket_ctr", "welch_p"), mw_rows(bt, "mann_whitney_bucket_ctr", "mw_p"), boot_rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    every = ab.select("exp_id", F.explode(F.array(*map(F.lit, METHODS))).alias("method"))
    return (every.join(out, ["exp_id", "method"], "left").fillna(0, subset=["n_control", "n_treatment"])
            .select(*REPORT_COLUMNS))


# ----------------------------------------------------------------------- jobs

def _units(spark: SparkSession, data_dir: str, kind: str | None = None) -> tuple[DataFrame, DataFrame]:
    logs = Logs(spark, data_dir)
    exps = logs.experiments
    if kind is not None:
        exps = exps.where(F.col("kind") == kind)
    return user_ctr_units(logs.feed, exps), exps


def run_user_ctr_units(spark: SparkSession, data_dir: str) -> DataFrame:
    units, _ = _units(spark, data_dir)
    return units.select("exp_id", "exp_group", "user_id", "likes", "views", "ctr")


def run_describe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_groups(*_units(spark, data_dir))


def run_describe_groups_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_groups(*_units(spark, data_dir), exact=False)


def run_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_histogram(*_units(spark, data_dir))


def run_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_ctr(*_units(spark, data_dir))


def run_mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return mann_whitney_ctr(*_units(spark, data_dir))


def run_group_global_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    units, exps = _units(spark, data_dir)
    found = group_global_ctr(units).drop("side")
    return registry_groups(exps).drop("side").join(found, GROUP, "left").fillna(0, subset=["users", "likes", "views"])


def run_smoothed_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_ctr_test(*_units(spark, data_dir))


def run_linearized_likes_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return linearized_likes_test(*_units(spark, data_dir))


def run_bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_ctr(_units(spark, data_dir)[0]).drop("side")


def run_bucket_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_tests(*_units(spark, data_dir))


def run_smoothed_ctr_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_ctr_rank_test(*_units(spark, data_dir))


def run_describe_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_experiment_metrics(*_units(spark, data_dir))


def run_experiment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_histograms(*_units(spark, data_dir))


def run_resampling_histograms(spark: SparkSession, data_dir: str, replicates: int = 2000, subsamples: int = 10000,
                              seed: int = SEED) -> DataFrame:
    return resampling_histograms(run_poisson_bootstrap_ctr(spark, data_dir, replicates, seed),
                                 run_aa_pvalues(spark, data_dir, subsamples, seed=seed), Logs(spark, data_dir).experiments)


def run_experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return experiment_segment_effects(logs.feed, logs.experiments)


def run_experiment_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment's user split is sound: equal sides, nobody on both, the same make-up."""
    logs = Logs(spark, data_dir)
    return split_balance(logs.feed, logs.experiments)


def run_poisson_bootstrap_ctr(spark: SparkSession, data_dir: str, replicates: int = 2000,
                              seed: int = SEED) -> DataFrame:
    units, exps = _units(spark, data_dir, "ab")
    return with_every_replicate(poisson_bootstrap_ctr(units, replicates, seed), exps, replicates)


def run_bootstrap_ctr_difference(spark: SparkSession, data_dir: str, replicates: int = 2000,
                                 seed: int = SEED) -> DataFrame:
    units, exps = _units(spark, data_dir, "ab")
    return with_registry_rows(bootstrap_ctr_difference(poisson_bootstrap_ctr(units, replicates, seed)), exps, ["replicates"])


def run_aa_pvalues(spark: SparkSession, data_dir: str, replicates: int = 10000, n: int = 500,
                   seed: int = SEED) -> DataFrame:
    units, exps = _units(spark, data_dir, "aa")
    return with_every_replicate(aa_pvalues(units, replicates, n, seed), exps, replicates).fillna(
        0, subset=["n_control", "n_treatment"])


def run_aa_split_check(spark: SparkSession, data_dir: str, replicates: int = 10000, n: int = 500,
                       seed: int = SEED) -> DataFrame:
    """A/A check: per-replicate p-values written as a side table, then summarised per experiment."""
    target = job_path(spark, "aa_pvalues", source_tag(data_dir))
    write_table(run_aa_pvalues(spark, data_dir, replicates, n, seed), target)
    pvalues = spark.read.parquet(target)
    return aa_split_check(pvalues)


def run_ab_test_report(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Experiment report over the registry's A/B experiments, written as a table."""
    units, exps = _units(spark, data_dir, "ab")
    units = units.persist(StorageLevel.MEMORY_AND_DISK)
    target = job_path(spark, "ab_test_report", source_tag(data_dir))
    write_table(ab_test_report(units, exps, replicates, seed), target)
    units.unpersist()
    return spark.read.parquet(target).select(*REPORT_COLUMNS)



# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"

USER_CTR_UNITS_SQL = f"""
WITH g AS (SELECT exp_id, first_day, last_day, control_group AS exp_group FROM experiments
           UNION ALL SELECT exp_id, first_day, last_day, treatment_group FROM experiments)
SELECT g.exp_id, f.exp_group, f.user_id,
       CAST(count(*) FILTER (WHERE {_ACTION} = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE {_ACTION} = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE {_ACTION} = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE {_ACTION} = 'view'), 0) AS ctr
FROM feed_actions f JOIN g ON f.exp_group = g.exp_group
 AND CAST(timezone('UTC', f.ts) AS DATE) BETWEEN g.first_day AND g.last_day
GROUP BY 1, 2, 3
"""

_GROUPS = """(SELECT exp_id, control_group AS exp_group FROM experiments
              UNION ALL SELECT exp_id, treatment_group FROM experiments)"""

DESCRIBE_GROUPS_SQL = f"""
SELECT exp_id, exp_group, count(user_id) AS users, count(ctr) AS n, avg(ctr) AS mean, stddev_samp(ctr) AS std,
       min(ctr) AS min, quantile_cont(ctr, 0.25) AS q25, quantile_cont(ctr, 0.5) AS median,
       quantile_cont(ctr, 0.75) AS q75, max(ctr) AS max
FROM {_GROUPS} g LEFT JOIN ({USER_CTR_UNITS_SQL}) u USING (exp_id, exp_group) GROUP BY 1, 2
"""

GROUP_GLOBAL_CTR_SQL = f"""
SELECT exp_id, exp_group, count(user_id) AS users, CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS global_ctr
FROM {_GROUPS} g LEFT JOIN ({USER_CTR_UNITS_SQL}) u USING (exp_id, exp_group) GROUP BY 1, 2
"""


def _histogram_sql(values: str, groups: str, span: str, keys: str, columns: str, count: str) -> str:
    """Counts of ``values`` in 20 bins of the edges in ``span``, which has lo and hi per ``keys``."""
    return f"""
WITH v AS ({values}), s AS ({span}),
b AS (SELECT {columns}, CASE WHEN hi = lo THEN 1
               ELSE 1 + CAST(len(list_filter(range(1, 20), lambda k: value >= lo + k * (hi - lo) / 20)) AS INT) END AS bin, count(*) AS c
      FROM v JOIN s USING ({keys}) WHERE value IS NOT NULL GROUP BY ALL),
g AS (SELECT {columns}, lo, hi, CAST(k AS INT) AS bin FROM ({groups}) LEFT JOIN s USING ({keys}), range(1, 21) t(k))
SELECT {columns}, bin, lo + (bin - 1) * (hi - lo) / 20 AS lower, CASE bin WHEN 20 THEN hi ELSE lo + bin * (hi - lo) / 20 END AS upper,
       CAST(coalesce(c, 0) AS BIGINT) AS {count}
FROM g LEFT JOIN b USING ({columns}, bin)
"""


CTR_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT exp_id, exp_group, ctr AS value FROM ({USER_CTR_UNITS_SQL})", f"SELECT * FROM {_GROUPS}",
    "SELECT exp_id, min(value) AS lo, max(value) AS hi FROM v GROUP BY 1", "exp_id", "exp_id, exp_group", "users")

# Per experiment, group and user: linearized likes and smoothed CTR.
_METRICS = f"""
SELECT u.exp_id, u.exp_group, kv.metric, kv.value
FROM ({USER_CTR_UNITS_SQL}) u JOIN experiments e USING (exp_id)
JOIN ({GROUP_GLOBAL_CTR_SQL}) own ON own.exp_id = u.exp_id AND own.exp_group = u.exp_group
JOIN ({GROUP_GLOBAL_CTR_SQL}) control ON control.exp_id = u.exp_id AND control.exp_group = e.control_group,
LATERAL (VALUES ('linearized_likes', u.likes - control.global_ctr * u.views),
                ('smoothed_ctr', (u.likes + 5 * own.global_ctr) / (u.views + 5))) kv(metric, value)
"""

USER_METRICS_HISTOGRAM_SQL = _histogram_sql(
    _METRICS, f"SELECT exp_id, exp_group, unnest(['linearized_likes', 'smoothed_ctr']) AS metric FROM {_GROUPS}",
    "SELECT exp_id, metric, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM v GROUP BY 1, 2",
    "exp_id, metric", "exp_id, exp_group, metric", "observations")

SMOOTHED_CTR_SUMMARY_SQL = f"""
SELECT exp_id, exp_group, 'smoothed_ctr' AS metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM {_GROUPS} g LEFT JOIN (SELECT * FROM ({_METRICS}) WHERE metric = 'smoothed_ctr') USING (exp_id, exp_group) GROUP BY 1, 2
"""

_SPLIT_ROWS = " UNION ALL ".join(f"""
SELECT exp_id, '{d}' AS dimension, user_id, side, CAST(arg_max({d}, (ts, {d})) FILTER (WHERE {d} IS NOT NULL) AS VARCHAR) AS v
FROM r GROUP BY exp_id, user_id, side""" for d in SEGMENT_DIMENSIONS)

SPLIT_BALANCE_SQL = f"""
WITH r AS (SELECT exp_id, exp_group = treatment_group AS side, f.* FROM feed_actions f JOIN experiments e
           ON exp_group IN (control_group, treatment_group) AND CAST(timezone('UTC', ts) AS DATE) BETWEEN first_day AND last_day),
u AS ({_SPLIT_ROWS}),
n AS (SELECT exp_id, count(DISTINCT user_id) FILTER (WHERE NOT side) AS c, count(DISTINCT user_id) FILTER (WHERE side) AS t,
             c + t - count(DISTINCT user_id) AS b FROM r GROUP BY 1),
o AS (SELECT exp_id, dimension, v, count(*) FILTER (WHERE NOT side) AS oc, count(*) FILTER (WHERE side) AS ot FROM u GROUP BY ALL),
x AS (SELECT exp_id, dimension, CAST(count(*) - 1 AS INT) AS df,
             sum((oc - c * (oc + ot) / (c + t)) ** 2 / (c * (oc + ot) / (c + t)) + (ot - t * (oc + ot) / (c + t)) ** 2 / (t * (oc + ot) / (c + t))) AS chi2
      FROM o JOIN n USING (exp_id) WHERE c > 0 AND t > 0 GROUP BY 1, 2 HAVING count(*) > 1
      UNION ALL SELECT exp_id, 'size', 1, ((c - (c + t) / 2) ** 2 + (t - (c + t) / 2) ** 2) / ((c + t) / 2) FROM n)
SELECT exp_id, dimension, coalesce(c, 0) AS n_control, coalesce(t, 0) AS n_treatment, coalesce(b, 0) AS n_both, chi2, df
FROM experiments CROSS JOIN (VALUES {', '.join(f"('{d}')" for d in (*SEGMENT_DIMENSIONS, 'size'))}) d(dimension)
LEFT JOIN n USING (exp_id) LEFT JOIN x USING (exp_id, dimension)
"""
