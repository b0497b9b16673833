"""Each job against its DuckDB statement, on sf0.01 and on the copy with odd rows."""

import os

import pytest

from feedpulse.plans import audience, etl, experiments, forecast, kpis, log_health, monitoring, posts, series, streams
from tests.oracle import assert_matches

CASES = [
    (kpis, "daily_active_posts"), (kpis, "messenger_daily_kpis"), (kpis, "new_users_feed"),
    (kpis, "new_users_messenger"), (kpis, "new_posts"), (kpis, "app_daily_metrics"), (kpis, "app_daily_report"),
    (kpis, "report_metric_series"), (kpis, "period_change"), (kpis, "feed_daily_report"), (kpis, "app_digest"),
    (etl, "user_feed_activity"), (etl, "user_dimension"), (etl, "messages_sent_per_user"),
    (etl, "messages_received_per_user"), (etl, "user_message_activity"), (etl, "user_daily_activity"),
    (etl, "segment_daily_kpis"), (etl, "daily_segment_etl"), (etl, "segment_etl_backfill"),
    (etl, "user_first_seen_merge"), (etl, "feed_actions_ingest"), (etl, "message_actions_ingest"),
    (monitoring, "interval_feed_metrics"), (monitoring, "interval_metrics"), (monitoring, "interval_alert_check"),
    (monitoring, "iqr_bands"), (monitoring, "anomaly_history"), (monitoring, "segment_interval_alerts"),
    (monitoring, "segment_anomaly_history"),
    (monitoring, "alert_messages"),
    (experiments, "user_ctr_units"), (experiments, "describe_groups"), (experiments, "group_global_ctr"),
    (experiments, "ctr_histogram"),
    (series, "daily_feed_series"), (series, "total_activity_series"), (series, "period_flag"),
    (series, "standardize_series"), (series, "repair_points"), (series, "future_frame"),
    (series, "impact_input_series"), (forecast, "backtest_splits"),
    (posts, "post_activity_merge"), (posts, "post_lifetime_report"), (audience, "user_retention_cohorts"),
    (kpis, "segment_daily_report"), (posts, "campaign_prize_posts"), (audience, "weekly_audience_flow"),
    (audience, "campaign_audience_report"), (log_health, "log_quality_report"), (log_health, "report_restatements"),
    (monitoring, "interval_alert_check_hourly"), (monitoring, "alert_drilldown"),
    (streams, "stream_interval_metrics"), (streams, "stream_alerts"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_statement(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    job = getattr(module, "run_" + name)
    sql = getattr(module, name.upper() + "_SQL")
    rows = assert_matches(job(spark, data_dir), data_dir, sql)
    assert rows > 0 or name == "alert_messages"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metrics_per_user_match_their_statements(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    for found, sql in ((experiments.run_experiment_histograms(spark, data_dir), experiments.USER_METRICS_HISTOGRAM_SQL),
                       (experiments.run_describe_experiment_metrics(spark, data_dir), experiments.SMOOTHED_CTR_SUMMARY_SQL)):
        assert_matches(found.where("metric != 'bucket_ctr'"), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_balance_matches_its_statement(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = experiments.run_experiment_split_balance(spark, data_dir)
    assert assert_matches(found.drop("p_value"), data_dir, experiments.SPLIT_BALANCE_SQL) > 0
