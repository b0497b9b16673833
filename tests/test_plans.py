"""Physical plan properties that keep the jobs scalable."""

import os
import re

from feedpulse.operators.two_sample import mann_whitney
from feedpulse.plans import experiments, kpis, monitoring


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "4000")
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]


def test_day_range_filters_reach_the_scan(spark, data_root):
    plan = plan_of(kpis.run_app_daily_report(spark, os.path.join(data_root, "sf0.01")))
    feed_scans = [s for s in scans(plan) if "feed_actions" in s]
    assert feed_scans
    for scan in feed_scans:
        assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ts,", scan), scan
        assert "city" not in scan and "country" not in scan


def test_interval_check_pushes_time_and_arrival_bounds(spark, data_root):
    plan = plan_of(monitoring.run_interval_metrics(spark, os.path.join(data_root, "sf0.01")))
    for scan in scans(plan):
        assert "GreaterThanOrEqual(ts," in scan and "LessThanOrEqual(received_at," in scan, scan


def test_experiment_days_are_broadcast(spark, data_root):
    plan = plan_of(experiments.run_user_ctr_units(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rank_sums_never_use_an_unpartitioned_window(spark):
    obs = spark.createDataFrame([(1, "control" if i % 2 else "treatment", float(i % 7)) for i in range(100)],
                                "exp_id long, side string, value double")
    plan = plan_of(mann_whitney(obs, ["exp_id"]))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert not re.search(r"\], \[\], \[", line), line


def test_day_partitioned_input_is_pruned_and_gives_the_same_kpis(spark, data_root, tmp_path):
    import datetime as dt

    from feedpulse.functions.columns import utc_day
    from feedpulse.sources.tables import Logs

    raw = Logs(spark, os.path.join(data_root, "sf0.001")).feed
    target = str(tmp_path / "feed_by_day")
    raw.withColumn("event_date", utc_day("ts")).write.partitionBy("event_date").parquet(target)
    by_day = spark.read.parquet(target)
    as_of = dt.date(2026, 5, 25)
    got = kpis.feed_daily_kpis(by_day, as_of)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, kpis.feed_daily_kpis(raw, as_of).collect()))
    plan = plan_of(got)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan), plan
    window = monitoring.interval_metrics(by_day, None, dt.datetime(2026, 5, 19), dt.datetime(2026, 5, 20, 10))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan_of(window))
