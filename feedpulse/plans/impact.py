"""Campaign impact: counterfactual fits on the pre-period, effects and summaries.

Spark reduces the events to daily series; each series (metric, and segment
where asked) is one ``applyInPandas`` group carrying only its own days, so
any number of series fit in parallel. Effects and summaries are then plain
aggregates and windows over the fitted rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio
from feedpulse.functions.stats import normal_upper_tail
from feedpulse.models.statespace import counterfactual
from feedpulse.plans.etl import segment_daily_kpis, segment_new_posts
from feedpulse.plans.series import campaign, day_flags, impact_input_series, repair_days
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import write_table
from feedpulse.sources.tables import Logs

Z95 = 1.959963984540054
TREND_METRICS = ["dau", "views", "likes"]
PLACEBO_FIT_DAYS = 41
SEGMENT_METRICS = ["dau", "views", "likes", "ctr", "active_posts", "new_posts"]


def _fit_group(keys: list[str], trend: bool, covariates: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        pre = pdf[pdf["period"] == "pre"]
        post = pdf[pdf["period"] == "post"]
        cols = keys + ["event_date", "actual", "predicted", "lower", "upper", "cum_sd"]
        y = pre["value"].to_numpy(dtype=float)
        if np.count_nonzero(~np.isnan(y)) < 3:  # too little to fit: the days stay, without a prediction
            return post.assign(actual=post["value"].astype(float), predicted=np.nan, lower=np.nan, upper=np.nan, cum_sd=np.nan)[cols]
        x_pre = pre[covariates].to_numpy(dtype=float) if covariates else np.zeros((len(pre), 0))
        x_post = post[covariates].to_numpy(dtype=float) if covariates else np.zeros((len(post), 0))
        if covariates:
            y = np.where(np.isnan(x_pre).any(axis=1), np.nan, y)
        unknown = np.isnan(x_post).any(axis=1)  # days whose covariates are missing have no prediction
        pred, sd, cum_sd, _ = counterfactual(y, np.nan_to_num(x_pre), np.nan_to_num(x_post), trend)
        pred = np.where(unknown, np.nan, pred)
        cum_sd = np.where(np.logical_or.accumulate(unknown), np.nan, cum_sd)
        out = post[keys + ["event_date"]].copy()
        out["actual"] = post["value"].to_numpy(dtype=float)
        out["predicted"] = pred
        out["lower"] = pred - Z95 * sd
        out["upper"] = pred + Z95 * sd
        out["cum_sd"] = cum_sd
        return out[cols]
    return fit


def counterfactual_fits(series: DataFrame, keys: list[str], trend: bool = False,
                        covariates: list[str] | None = None) -> DataFrame:
    """Per series (``keys``): post-day actual, counterfactual prediction, 95% bounds and cumulative sd.

    ``series`` holds keys, event_date, value, period ('pre'/'post') and any
    covariate columns. Only pre-period values enter a fit.
    """
    covariates = covariates or []
    key_types = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    schema = (f"{key_types}, event_date date, actual double, predicted double, lower double, upper double, "
              "cum_sd double")
    cols = [*keys, "event_date", "value", "period", *covariates]
    return series.select(*cols).groupBy(*keys).applyInPandas(_fit_group(keys, trend, covariates), schema)


def impact_effects(fits: DataFrame, keys: list[str]) -> DataFrame:
    """Pointwise and cumulative effects with bounds; cumulative bounds use the joint error covariance."""
    w = Window.partitionBy(*keys).orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eff = (fits.withColumn("point_effect", F.col("actual") - F.col("predicted"))
           .withColumn("point_lower", F.col("actual") - F.col("upper"))
           .withColumn("point_upper", F.col("actual") - F.col("lower"))
           .withColumn("cum_effect", F.sum("point_effect").over(w)))
    return eff.select(*keys, "event_date", "actual", "predicted", "point_effect", "point_lower", "point_upper",
                      "cum_effect", (F.col("cum_effect") - Z95 * F.col("cum_sd")).alias("cum_lower"),
                      (F.col("cum_effect") + Z95 * F.col("cum_sd")).alias("cum_upper"))


SUMMARY_COLUMNS = ["days", "actual_avg", "actual_cum", "pred_avg", "pred_cum", "abs_effect", "lower", "upper",
                   "rel_effect", "p_value", "significant"]


def impact_summary(fits: DataFrame, keys: list[str]) -> DataFrame:
    """Average and cumulative actual and predicted values, effect with 95% interval and tail probability."""
    agg = fits.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.avg("actual").alias("actual_avg"),
        F.sum("actual").alias("actual_cum"), F.avg("predicted").alias("pred_avg"),
        F.max_by("cum_sd", "event_date").alias("_cum_sd"))
    se = F.col("_cum_sd") / F.col("days")
    out = (agg.withColumn("pred_cum", F.col("pred_avg") * F.col("days"))
           .withColumn("abs_effect", F.col("actual_avg") - F.col("pred_avg"))
           .withColumn("lower", F.col("abs_effect") - Z95 * se)
           .withColumn("upper", F.col("abs_effect") + Z95 * se)
           .withColumn("rel_effect", F.try_divide(F.col("abs_effect"), F.nullif(F.col("pred_avg"), F.lit(0.0))))
           .withColumn("p_value", F.when(se > 0, normal_upper_tail(F.col("abs_effect") / se)))
           .withColumn("significant", F.coalesce((F.col("lower") > 0) | (F.col("upper") < 0), F.lit(False))))
    return out.select(*keys, *SUMMARY_COLUMNS)


def placebo_periods(series: DataFrame, days: int, fit_days: int = PLACEBO_FIT_DAYS) -> DataFrame:
    """The quiet days before a campaign, cut into every run of ``days`` days that has ``fit_days`` days before it.

    Each run is a series of its own, numbered by ``run``: its days are labelled 'post', the ones just before it 'pre'.
    """
    by_day = Window.partitionBy("metric").orderBy("event_date")
    quiet = series.where("period = 'pre'").withColumn("at", F.row_number().over(by_day)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("metric")))
    first = F.greatest(F.col("at") - days + 1, F.lit(fit_days + 1))  # runs that begin here or later hold the day or are fitted on it
    last = F.least(F.col("at") + fit_days, F.col("n") - days + 1)
    runs = quiet.where(first <= last).withColumn("run", F.explode(F.sequence(first, last)))
    return runs.select("metric", "run", "event_date", "value", F.when(F.col("at") < F.col("run"), "pre").otherwise("post").alias("period"))


def impact_placebo_check(series: DataFrame, days: int) -> DataFrame:
    """Effects that the local-level model reports for quiet periods as long as the campaign, where there was none."""
    keys = ["metric", "run"]
    fits = counterfactual_fits(placebo_periods(series, days), keys)
    spans = fits.groupBy(*keys).agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    return impact_summary(fits, keys).join(spans, keys).select(
        "metric", "first_day", "last_day", "actual_avg", "pred_avg", "abs_effect", "lower", "upper", F.col("significant").alias("false_alarm"))


def covariate_series(long: DataFrame, response: str, covariates: list[str]) -> DataFrame:
    """Response values with covariate columns side by side, joined on the day."""
    base = long.where(F.col("metric") == response)
    for c in covariates:
        base = base.join(long.where(F.col("metric") == c).select("event_date", F.col("value").alias(c)),
                         "event_date", "left")
    return base


def segment_series(feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Daily feed metrics per segment value (gender, age, os), gap-free up to the campaign end, repaired, labelled."""
    kpis = segment_daily_kpis(feed)
    camp = campaign(marks)
    segs = kpis.groupBy("dimension", "dimension_value").agg(F.min("event_date").alias("_first"))
    grid = (segs.withColumn("_one", F.lit(1)).join(F.broadcast(camp.withColumn("_one", F.lit(1))), "_one")
            .select("dimension", "dimension_value", "campaign_first",
                    F.explode(F.sequence("_first", "campaign_last")).alias("event_date")))
    day = ["dimension", "dimension_value", "event_date"]
    wide = (grid.join(kpis, day, "left").join(segment_new_posts(feed), day, "left")
            .fillna(0, subset=["dau", "views", "likes", "active_posts", "new_posts"])
            .withColumn("ctr", ratio("likes", "views"))
            .withColumn("period", F.when(F.col("event_date") < F.col("campaign_first"), "pre").otherwise("post")))
    long = wide.select("dimension", "dimension_value", "event_date", "period",
                       *[F.col(m).cast("double").alias(m) for m in SEGMENT_METRICS]).unpivot(
        ["dimension", "dimension_value", "event_date", "period"], SEGMENT_METRICS, "metric", "value")
    return repair_days(long, day_flags(marks, "bad_day"), ["dimension", "dimension_value", "metric"], one_side=True).drop("repaired")


# ----------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return impact_input_series(logs.feed, logs.day_marks)


def local_level_fits(series: DataFrame) -> DataFrame:
    return counterfactual_fits(series, ["metric"], trend=False)


def local_trend_fits(series: DataFrame) -> DataFrame:
    return counterfactual_fits(series.where(F.col("metric").isin(TREND_METRICS)), ["metric"], trend=True)


def covariate_fits(series: DataFrame) -> DataFrame:
    return counterfactual_fits(covariate_series(series, "views", ["active_posts"]), ["metric"], trend=True,
                               covariates=["active_posts"])


FIT_COLUMNS = ["metric", "event_date", "actual", "predicted", "lower", "upper"]


def run_impact_local_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_level_fits(_inputs(spark, data_dir)).select(*FIT_COLUMNS)


def run_impact_local_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_trend_fits(_inputs(spark, data_dir)).select(*FIT_COLUMNS)


def run_impact_with_covariate(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariate_fits(_inputs(spark, data_dir)).select(*FIT_COLUMNS)


def run_impact_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_effects(local_level_fits(_inputs(spark, data_dir)), ["metric"])


def run_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_summary(local_level_fits(_inputs(spark, data_dir)), ["metric"])


def run_campaign_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three counterfactual models; writes the summary and the daily effects tables."""
    series = _inputs(spark, data_dir).cache()
    fits = (local_level_fits(series).withColumn("model", F.lit("level"))
            .unionByName(local_trend_fits(series).withColumn("model", F.lit("trend")))
            .unionByName(covariate_fits(series).withColumn("model", F.lit("trend_covariate"))))
    tag = source_tag(data_dir)
    fits_path = job_path(spark, "campaign_impact", tag, "fits")
    write_table(fits, fits_path)
    stored = spark.read.parquet(fits_path)
    write_table(impact_effects(stored, ["model", "metric"]), job_path(spark, "campaign_impact", tag, "effects"))
    summary_path = job_path(spark, "campaign_impact", tag, "summary")
    write_table(impact_summary(stored, ["model", "metric"]), summary_path)
    series.unpersist()
    return spark.read.parquet(summary_path).select("model", "metric", *SUMMARY_COLUMNS)


def run_impact_placebo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the campaign's impact method finds an effect in periods without a campaign."""
    logs = Logs(spark, data_dir)
    first, last = campaign(logs.day_marks).first()
    days = (last - first).days + 1 if first else 1  # without a campaign the series is empty
    return impact_placebo_check(impact_input_series(logs.feed, logs.day_marks), days)


def run_segment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-level campaign impact for every feed metric of every gender, age and os segment."""
    logs = Logs(spark, data_dir)
    keys = ["dimension", "dimension_value", "metric"]
    fits = counterfactual_fits(segment_series(logs.feed, logs.day_marks), keys, trend=False)
    return impact_summary(fits, keys)

