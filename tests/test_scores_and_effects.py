"""Hand-worked forecast scores, campaign effects and experiment checks, on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import experiments, forecast, impact, kpis

FIRST = dt.date(2026, 4, 6)


def day(offset):
    return FIRST + dt.timedelta(days=offset)


def activity(spark, values):
    rows = [(day(i), 10 + i % 3, v, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "event_date date, dau long, total_activity long, anomaly int")


def test_forecast_scores_hand_worked(spark):
    predictions = spark.createDataFrame(
        [(1, "rolling", 1, day(2), 10.0, 12.0), (1, "rolling", 2, day(3), 0.0, 1.0)],
        "model_number int, window string, fold int, event_date date, actual double, prediction double")
    got = {r.score: r.value for r in forecast.forecast_scores(predictions, activity(spark, [10, 20, 10, 20])).collect()}
    assert got == pytest.approx({"mae": 1.5, "mse": 2.5, "mape": 0.2, "smape": (4 / 22 + 2) / 2, "wmape": 0.3,
                                 "rmsse": (2.5 / 100) ** 0.5})


def test_best_model_takes_the_lower_number_on_ties_and_skips_nulls(spark):
    scores = spark.createDataFrame(
        [(3, "rolling", "mae", 1.0), (2, "rolling", "mae", 1.0), (1, "rolling", "mae", None), (4, "rolling", "mae", 2.0)],
        "model_number int, window string, score string, value double")
    assert [(r.model_number, r.value) for r in forecast.best_model(scores).collect()] == [(2, 1.0)]


def test_later_days_never_change_a_folds_predictions(spark):
    values = [100 + 3 * i + 7 * (i % 7) for i in range(21)]

    def first_fold(series):
        rows = forecast.backtest_predictions(series, FIRST).where("fold = 1").collect()
        return {(r.model_number, r.window, r.event_date): r.prediction for r in rows}

    before = first_fold(activity(spark, values))
    after = first_fold(activity(spark, values[:14] + [9000] * 7))
    assert len(before) == len(forecast.MODELS) * 2 * 7 and before == pytest.approx(after)


def test_impact_effects_and_summary_hand_worked(spark):
    fits = spark.createDataFrame(
        [("views", day(0), 12.0, 10.0, 8.0, 12.0, 1.0), ("views", day(1), 14.0, 10.0, 7.0, 13.0, 2.0)],
        "metric string, event_date date, actual double, predicted double, lower double, upper double, cum_sd double")
    last = impact.impact_effects(fits, ["metric"]).orderBy("event_date").collect()[1]
    assert (last.point_effect, last.point_lower, last.point_upper, last.cum_effect) == (4.0, 1.0, 7.0, 6.0)
    assert (last.cum_lower, last.cum_upper) == pytest.approx((6 - 1.96 * 2, 6 + 1.96 * 2), abs=1e-3)
    total = impact.impact_summary(fits, ["metric"]).first()
    assert (total.days, total.actual_cum, total.pred_cum, total.abs_effect, total.rel_effect) == (2, 26.0, 20.0, 3.0, 0.3)
    assert (total.lower, total.upper) == pytest.approx((3 - 1.96, 3 + 1.96), abs=1e-3)
    assert total.significant and total.p_value == pytest.approx(0.00135, abs=1e-5)


def test_impact_without_enough_history_or_covariates_has_no_prediction(spark):
    rows = [("short", day(i), 5.0, 1.0, "pre" if i < 2 else "post") for i in range(3)]
    rows += [("long", day(i), 5.0 + i % 2, None if i == 10 else 1.0 * (i % 3), "pre" if i < 10 else "post") for i in range(12)]
    series = spark.createDataFrame(rows, "metric string, event_date date, value double, likes double, period string")
    got = {(r.metric, r.event_date): r for r in impact.counterfactual_fits(series, ["metric"], covariates=["likes"]).collect()}
    assert set(got) == {("short", day(2)), ("long", day(10)), ("long", day(11))}
    assert got["short", day(2)].actual == 5.0 and got["short", day(2)].predicted is None
    assert got["long", day(10)].predicted is None and got["long", day(11)].predicted is not None


def test_split_check_and_bootstrap_interval_hand_worked(spark):
    pvalues = spark.createDataFrame([(1, k, 500, 400, p) for k, p in enumerate([0.05, 0.2, None, 0.5])],
                                    "exp_id long, replicate int, n_control long, n_treatment long, p_value double")
    row = experiments.aa_split_check(pvalues).first()
    assert (row.replicates, row.n_used_control, row.n_used_treatment, row.rejection_pct, row.p_median) == (4, 500, 400, 25.0, 0.2)
    replicas = spark.range(101).select(F.lit(1).alias("exp_id"), F.lit(0.5).alias("ctr_control"),
                                       (F.lit(0.5) + (F.col("id") - 20) / 1000).alias("ctr_treatment"))
    diff = experiments.bootstrap_ctr_difference(replicas).first()
    assert (diff.mean_diff, diff.lower, diff.upper) == pytest.approx((0.03, -0.0175, 0.0775))
    assert (diff.share_positive, diff.share_negative) == pytest.approx((80 / 101, 20 / 101))


def test_approximate_daily_users_are_near_the_exact_ones(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    exact, near = ({r.event_date: r.dau for r in run(spark, data_dir).collect()}
                   for run in (kpis.run_feed_daily_report, kpis.run_feed_daily_kpis_approx))
    assert exact and near == pytest.approx(exact, rel=0.05)
