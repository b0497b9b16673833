"""Two-sample tests as distributed aggregates.

Input is an observation table ``(keys..., side, value)`` with ``side`` either
'control' or 'treatment'. Every test is treatment minus control.

* Welch: one conditional aggregate per key (count, mean, sample variance of
  each side), then closed-form t, df and a Student-t tail from Commons Math.
* Mann-Whitney: ranks without a global sort. Observations are counted per
  distinct value; the distinct values of a key are cut into ranges at
  approximate quantiles, running counts are taken inside each range (one
  task per range) and shifted by the broadcast totals of earlier ranges.
  Mid-ranks, the treatment rank sum and the tie term then follow from sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.stats import student_t_two_sided

CONTROL, TREATMENT = "control", "treatment"


def _side(name: str, col: F.Column) -> F.Column:
    return F.when(F.col("side") == name, col)


def side_moments(obs: DataFrame, keys: list[str], keep_empty: bool = False) -> DataFrame:
    """Per key: n, mean and sample variance of the non-NULL values of each side.

    With ``keep_empty`` a key whose values are all NULL has a row too.
    """
    v = F.col("value")
    return (obs if keep_empty else obs.where(v.isNotNull())).groupBy(*keys).agg(
        F.count(_side(CONTROL, v)).alias("n_control"), F.count(_side(TREATMENT, v)).alias("n_treatment"),
        F.avg(_side(CONTROL, v)).alias("mean_control"), F.avg(_side(TREATMENT, v)).alias("mean_treatment"),
        F.var_samp(_side(CONTROL, v)).alias("var_control"), F.var_samp(_side(TREATMENT, v)).alias("var_treatment"))


def welch_from_moments(m: DataFrame, keys: list[str]) -> DataFrame:
    """t, df and two-sided p from side moments; NULL with under 2 values a side or both variances 0."""
    se_c = F.col("var_control") / F.col("n_control")
    se_t = F.col("var_treatment") / F.col("n_treatment")
    ok = ((F.col("n_control") >= 2) & (F.col("n_treatment") >= 2)
          & ~((F.col("var_control") == 0) & (F.col("var_treatment") == 0)))
    t = F.when(ok, (F.col("mean_treatment") - F.col("mean_control")) / F.sqrt(se_c + se_t))
    df = F.when(ok, (se_c + se_t) ** 2 / (se_c ** 2 / (F.col("n_control") - 1)
                                          + se_t ** 2 / (F.col("n_treatment") - 1)))
    staged = m.withColumn("t", t).withColumn("df", df)
    return staged.select(*keys, "n_control", "n_treatment", "mean_control", "mean_treatment", "t", "df",
                         F.when(F.col("t").isNotNull(), student_t_two_sided(F.col("t"), F.col("df")))
                         .alias("p_value"))


def welch_test(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Unequal-variance t-test per key."""
    return welch_from_moments(side_moments(obs, keys), keys)


def value_counts(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and distinct value: observations in total and in treatment."""
    return (obs.where(F.col("value").isNotNull()).groupBy(*keys, "value")
            .agg(F.count(F.lit(1)).alias("c"), F.count(_side(TREATMENT, F.lit(1))).alias("c_t")))


def mid_ranks(counts: DataFrame, keys: list[str], ranges: int = 64) -> DataFrame:
    """Adds the mid-rank of each distinct value within its key (equal values share it)."""
    if ranges <= 1:
        ranged = counts.withColumn("_range", F.lit(0))
    else:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = counts.groupBy(*keys).agg(F.percentile_approx("value", probs, 10000).alias("_cuts"))
        ranged = (counts.join(F.broadcast(cuts), keys)
                  .withColumn("_range", F.size(F.filter("_cuts", lambda x: x < F.col("value"))))
                  .drop("_cuts"))
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("c").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), [*keys, "_range"])
            .withColumn("below", F.col("_offset") + F.coalesce(F.sum("c").over(inside), F.lit(0)))
            .withColumn("mid_rank", F.col("below") + (F.col("c") + 1) / 2.0)
            .drop("_range", "_offset"))


def mann_whitney(obs: DataFrame, keys: list[str], ranges: int = 64) -> DataFrame:
    """Two-sided rank-sum test per key with tie and 0.5 continuity corrections.

    u is the treatment's U statistic; the control's is ``n_c*n_t - u``.
    """
    ranked = mid_ranks(value_counts(obs, keys), keys, ranges)
    agg = ranked.groupBy(*keys).agg(
        F.sum("c").alias("N"), F.sum("c_t").alias("n_treatment"),
        F.sum(F.col("c_t") * F.col("mid_rank")).alias("rank_sum"),
        F.sum(F.col("c").cast("double") ** 3 - F.col("c")).alias("ties"))
    n_t = F.col("n_treatment")
    n_c = F.col("n_control")
    big_n = F.col("N").cast("double")
    s2 = n_c * n_t / 12.0 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1)))
    staged = (agg.withColumn("n_control", F.col("N") - n_t)
              .withColumn("_ok", (n_c > 0) & (n_t > 0))
              .withColumn("_s", F.when(F.col("_ok"), F.sqrt(s2)))
              .withColumn("u", F.when(F.col("_ok"), F.col("rank_sum") - n_t * (n_t + 1) / 2.0))
              .withColumn("z", F.when(F.col("_s") > 0, (F.abs(F.col("u") - n_c * n_t / 2.0) - 0.5) / F.col("_s"))))
    p = F.least(F.lit(1.0), _erfc_signed(F.col("z")))
    return staged.select(*keys, "n_control", "n_treatment",
                         F.when(F.col("z").isNotNull(), F.col("u")).alias("u"), "z",
                         F.when(F.col("z").isNotNull(), p).alias("p_value"))


def _erfc_signed(z: F.Column) -> F.Column:
    """erfc(z / sqrt 2) for any sign of z (a z below 0 gives a value above 1)."""
    arg = (z / math.sqrt(2.0)).cast("double")
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg).cast("double")
