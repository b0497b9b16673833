"""Hand-worked cases on rows built here, including odd ones (NULLs, ties, repeats)."""

import datetime as dt
import math
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from feedpulse.functions.columns import rounded_ctr
from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.text import day_label, fixed2, grouped_int
from feedpulse.operators.two_sample import mann_whitney, welch_test
from feedpulse.plans import etl, experiments, kpis, monitoring, series
from feedpulse.sources.schemas import DAY_MARK_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.date(2026, 5, 24)


def ts(hour, minute=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def feed_rows(spark, rows):
    """rows: (ts, user, post, action, gender, age, os) -> feed table."""
    full = [(t, u, p, a, g, age, None, None, os_, None, 1, t) for t, u, p, a, g, age, os_ in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark, rows):
    """rows: (ts, sender, recipient, gender, age, os) -> message table."""
    full = [(t, s, r, g, age, None, None, os_, None, t) for t, s, r, g, age, os_ in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


ATTRS = {1: (0, 20, "iOS"), 2: (1, 20, "Android"), 3: (1, 30, "iOS"), 4: (0, 30, "Android")}


def test_segment_rollup_small_day(spark):
    f = [(ts(9), 1, 10, "view", *ATTRS[1]), (ts(10), 1, 11, " View", *ATTRS[1]), (ts(11), 1, 10, "like\t", *ATTRS[1]),
         (ts(9), 4, 10, "view", *ATTRS[4]), (ts(9), 4, 10, "view", *ATTRS[4]), (ts(12), 4, 12, "VIEW", *ATTRS[4])]
    m = [(ts(9), 1, 2, *ATTRS[1]), (ts(9, 5), 1, 2, *ATTRS[1]), (ts(9, 6), 1, 3, *ATTRS[1]),
         (ts(10), 3, 2, *ATTRS[3]), (ts(11), 2, 9, *ATTRS[2]), (ts(11), 2, None, *ATTRS[2])]
    out = etl.segment_counters(feed_rows(spark, f), message_rows(spark, m), DAY, DAY)
    got = {(r.dimension, r.dimension_value): tuple(r[c] for c in etl.COUNTERS) for r in out.collect()}
    # views, likes, messages_received, messages_sent, users_received, users_sent
    expected = {
        ("gender", "0"): (5, 1, 0, 3, 0, 2), ("gender", "1"): (0, 0, 4, 2, 3, 2),
        ("age", "20"): (2, 1, 3, 4, 2, 3), ("age", "30"): (3, 0, 1, 1, 1, 1),
        ("os", "iOS"): (2, 1, 1, 4, 1, 3), ("os", "Android"): (3, 0, 3, 1, 2, 1),
        ("gender", "unknown"): (0, 0, 1, 0, 1, 0), ("age", "unknown"): (0, 0, 1, 0, 1, 0),
        ("os", "unknown"): (0, 0, 1, 0, 1, 0),
    }
    assert got == expected
    totals = {}
    for (dim, _), vals in got.items():
        totals[dim] = tuple(a + b for a, b in zip(totals.get(dim, (0,) * 6), vals))
    assert len(set(totals.values())) == 1


def test_segment_load_is_idempotent(spark, tmp_path):
    f = [(ts(9, day=DAY - dt.timedelta(days=d)), 1, 10, "view", *ATTRS[1]) for d in range(3)]
    m = [(ts(9, day=DAY - dt.timedelta(days=1)), 1, 2, *ATTRS[1])]
    feed, msgs = feed_rows(spark, f), message_rows(spark, m)
    target = str(tmp_path / "segments")
    etl.load_segments(feed, msgs, DAY - dt.timedelta(days=2), DAY, target, days_per_job=2)
    once = sorted(map(tuple, etl.read_segments(spark, target).collect()))
    etl.load_segments(feed, msgs, DAY - dt.timedelta(days=1), DAY - dt.timedelta(days=1), target)
    etl.load_segments(feed, msgs, DAY - dt.timedelta(days=2), DAY, target)
    assert sorted(map(tuple, etl.read_segments(spark, target).collect())) == once


def test_reloading_a_day_that_became_empty_clears_it(spark, tmp_path):
    before = DAY - dt.timedelta(days=1)
    rows = [(ts(9, day=before), 1, 10, "view", *ATTRS[1]), (ts(9), 1, 10, "view", *ATTRS[1])]
    target = str(tmp_path / "segments")
    etl.load_segments(feed_rows(spark, rows), message_rows(spark, []), before, DAY, target)
    etl.load_segments(feed_rows(spark, rows[:1]), message_rows(spark, []), DAY, DAY, target)
    assert {r.event_date for r in etl.read_segments(spark, target).collect()} == {before}


def test_user_table_merge_is_idempotent_and_resumes(spark, tmp_path):
    days = [DAY - dt.timedelta(days=d) for d in range(4)]
    f = [(ts(8, day=d), 1, 10, "view", 0, 20 + i, "iOS") for i, d in enumerate(reversed(days))]
    f.append((ts(8, day=days[0]), 1, 10, "view", None, None, None))
    m = [(ts(9, day=days[2]), 2, 1, 1, 40, "Android")]
    feed, msgs = feed_rows(spark, f), message_rows(spark, m)
    root = str(tmp_path / "users")
    etl.merge_user_days(spark, feed, msgs, root, days[-1], days[1], days_per_step=1)
    etl.merge_user_days(spark, feed, msgs, root, days[-1], days[0], days_per_step=1)
    etl.merge_user_days(spark, feed, msgs, root, days[-1], days[0], days_per_step=1)
    got = {r.user_id: r for r in etl.user_table(spark, root).collect()}
    assert got[1].first_feed_day == days[-1] and got[1].first_message_day is None
    assert got[1].age == 23 and got[1].os == "iOS"
    assert got[2].first_message_day == days[2] and got[2].first_feed_day is None


def test_late_rows_enter_the_stored_user_table(spark, tmp_path):
    before = DAY - dt.timedelta(days=1)
    on_time = [(ts(8, day=before), 1, 10, "view", 0, 20, "iOS"), (ts(9), 2, 10, "view", 1, 30, "iOS")]
    late = [(ts(7, day=before), 2, 10, "view", 1, 29, "iOS"), (ts(9, day=before), 1, 10, "view", 0, 21, "Android"),
            (ts(9, day=before), 3, 10, "like", 0, 40, "iOS")]
    feed, msgs = feed_rows(spark, on_time), message_rows(spark, [(ts(8), 1, 2, None, None, None)])
    root = str(tmp_path / "users")
    etl.merge_user_days(spark, feed, msgs, root, before, DAY)
    # one late row shares its arrival second with the newest row merged so far, one has no arrival time
    times = [ts(9), ts(12), None]
    arrived = feed_rows(spark, late).collect()
    later = feed.unionByName(spark.createDataFrame(
        [(*tuple(row)[:-1], time) for row, time in zip(sorted(arrived, key=lambda r: r.user_id), times)], FEED_SCHEMA))
    for day in (DAY, DAY):
        assert etl.ensure_user_table(spark, later, msgs, root, day) == DAY
        fresh = str(tmp_path / "fresh")
        etl.merge_user_days(spark, later, msgs, fresh, before, DAY)
        got = sorted(map(tuple, etl.user_table(spark, root).collect()))
        assert got == sorted(map(tuple, etl.user_table(spark, fresh).collect()))
    assert [row[0] for row in got] == [1, 2, 3] and got[0][5:] == (21, "Android") and got[1][1] == before
    assert etl.latest_step(spark, root).number == 2


def test_ingest_rejects_mismatched_schema(spark, tmp_path):
    from feedpulse.sources.tables import SchemaMismatch, read_declared

    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "x")], "user_id int, action string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, FEED_SCHEMA, "feed_actions")


def test_ingest_quarantines_bad_rows(spark):
    f = [(ts(9), 1, 10, " Like ", 0, 20, "iOS"), (ts(9), 1, None, "view", 0, 20, "iOS"),
         (ts(9), 1, 11, "share", 0, 20, "iOS"), (ts(9), 1, 11, None, 0, 20, "iOS"), (None, 2, 11, "view", 0, 20, "iOS")]
    clean, bad = etl.validate_feed(feed_rows(spark, f))
    assert [r.action for r in clean.collect()] == ["like"]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["action is not view or like", "action is not view or like", "post_id is null", "ts is null"]


def bands_frame(spark, values):
    start = dt.datetime(2026, 5, 1)
    rows = [("m", start + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, bucket timestamp, value double")


def test_iqr_bands_hand_worked(spark):
    values = [10, 12, 11, 13, 12, 14, 11, 13, 12, 40]
    centred = bands_frame(spark, values)
    c = monitoring.iqr_bands(centred, ["metric"], 4, 5, centred=True).orderBy("bucket").collect()
    t = monitoring.iqr_bands(centred, ["metric"], 4, 5, centred=False).orderBy("bucket").collect()
    assert [r.q25 for r in c[:5]] == [None] * 5
    assert (c[5].q25, c[5].q75) == (11.0, 12.0) and (c[6].q25, c[6].q75) == (12.0, 13.0)
    assert (c[3].low, c[3].up) == (7.0, 16.0)
    assert c[6].low == pytest.approx(6.5) and c[6].up == pytest.approx(17.75)
    assert t[8].low == pytest.approx(6.3333333) and t[8].up == pytest.approx(18.3333333)
    assert (c[9].low, c[9].up) == pytest.approx((t[9].low, t[9].up))
    flags = [monitoring.outside(F.lit(r.value), F.lit(r.low), F.lit(r.up)) for r in t]
    judged = spark.range(1).select(*[f.alias(f"c{i}") for i, f in enumerate(flags)]).first()
    assert list(judged) == [False] * 9 + [True]


def test_alert_message_on_spike_and_outage(spark):
    start = dt.datetime(2026, 5, 1)
    rows = [("views", start + dt.timedelta(minutes=15 * i), float(v), float(p) if p is not None else None)
            for i, (v, p) in enumerate([(40, 12), (0, 40)])]
    check = spark.createDataFrame(rows, "metric string, bucket timestamp, value double, prev_value double")
    check = check.withColumn("low", F.lit(6.3)).withColumn("up", F.lit(18.3)).withColumn("is_alert", F.lit(True))
    msgs = {r.value: r for r in monitoring.alert_messages(check).collect()}
    assert msgs[40].change_pct == pytest.approx(233.3333333) and msgs[40].direction == "up"
    assert msgs[40].message == "00:00 - 00:15\n\nviews: 40\n\nperiod ago: 233.33% ⬆️"
    assert msgs[0].direction == "down" and msgs[0].message.endswith("period ago: -100.00% ⬇️")


def test_welch_and_mann_whitney_hand_worked(spark):
    rows = [(1, "treatment", float(v)) for v in (1, 2, 3, 4, 5)] + [(1, "control", float(v)) for v in (2, 4, 6, 8, 10)]
    rows += [(1, "control", None)]
    obs = spark.createDataFrame(rows, "exp_id long, side string, value double")
    w = welch_test(obs, ["exp_id"]).first()
    assert (w.t, w.df, w.p_value) == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    m = mann_whitney(obs, ["exp_id"]).first()
    assert (m.u, m.z, m.p_value) == pytest.approx((5.0, 1.471196, 0.141238), abs=1e-6)


def test_mid_ranks_equal_brute_force_under_any_split(spark):
    import random

    import pandas as pd

    rng = random.Random(7)
    rows = [(k, rng.choice(["control", "treatment"]), float(rng.randint(0, 30))) for k in (1, 2) for _ in range(300)]
    obs = spark.createDataFrame(rows, "exp_id long, side string, value double")
    for ranges in (1, 3, 16):
        got = {r.exp_id: r.u for r in mann_whitney(obs.repartition(5), ["exp_id"], ranges).collect()}
        for k in (1, 2):
            pdf = pd.DataFrame([r for r in rows if r[0] == k], columns=["k", "side", "value"])
            pdf["rank"] = pdf["value"].rank(method="average")
            t = pdf[pdf.side == "treatment"]
            assert got[k] == pytest.approx(t["rank"].sum() - len(t) * (len(t) + 1) / 2)


def test_ratio_metrics_hand_worked(spark):
    units = spark.createDataFrame(
        [(1, 1, "control", 10, 1, 4), (1, 1, "control", 11, 3, 6), (1, 2, "treatment", 12, 3, 4),
         (1, 2, "treatment", 13, 0, 1), (1, 2, "treatment", 14, 0, 0)],
        "exp_id long, exp_group int, side string, user_id long, likes long, views long")
    smooth = {r.user_id: r.smoothed for r in experiments.smoothed_ctr(units).collect()}
    lin = {r.user_id: r.linearized for r in experiments.linearized_likes(units).collect()}
    assert [smooth[u] for u in (10, 11, 12, 13)] == pytest.approx([1 / 3, 5 / 11, 2 / 3, 0.5])
    assert smooth[14] == pytest.approx(0.6)
    assert [lin[u] for u in (10, 11, 12, 13, 14)] == pytest.approx([-0.6, 0.6, 1.4, -0.4, 0.0])


def test_bucket_hash_equals_the_xxhash_package(spark):
    ids = list(range(-5, 200)) + [2 ** 40 + 17, -(2 ** 62), 2 ** 63 - 1, 1000777]
    got = {r.id: r.b for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select("id", hash_bucket(F.col("id"), 50).alias("b")).collect()}
    for i in ids:
        assert got[i] == xxhash.xxh64(struct.pack("<q", i), seed=0).intdigest() % 50


def test_poisson_replicates_do_not_depend_on_layout(spark):
    rows = [(1, "control" if u % 2 else "treatment", 0, u, u % 5, 5 + u % 7) for u in range(400)]
    units = spark.createDataFrame(rows, "exp_id long, side string, exp_group int, user_id long, likes long, views long")
    a = experiments.poisson_bootstrap_ctr(units, 50, seed=3).orderBy("replicate").collect()
    b = experiments.poisson_bootstrap_ctr(units.repartition(7), 50, seed=3).orderBy("replicate").collect()
    assert a == b
    pooled_c = sum(r[4] for r in rows if r[1] == "control") / sum(r[5] for r in rows if r[1] == "control")
    assert sum(r.ctr_control for r in a) / len(a) == pytest.approx(pooled_c, rel=0.02)


def test_bootstrap_spreads_as_independent_unit_weights_do(spark):
    rows = [(1, side, u, u % 4, 4 + u % 3) for side in ("control", "treatment") for u in range(600)]
    units = spark.createDataFrame(rows, "exp_id long, side string, user_id long, likes long, views long")
    got = experiments.poisson_bootstrap_ctr(units, 4000, seed=3).agg(
        F.avg("ctr_control"), F.stddev("ctr_control"), F.stddev("ctr_treatment"), F.corr("ctr_control", "ctr_treatment")).first()
    likes, views = sum(r[3] for r in rows) / 2, sum(r[4] for r in rows) / 2
    pooled = likes / views
    spread = math.sqrt(sum((r[3] - pooled * r[4]) ** 2 for r in rows) / 2) / views
    assert got[0] == pytest.approx(pooled, rel=0.005)
    assert (got[1], got[2]) == pytest.approx((spread, spread), rel=0.06) and abs(got[3]) < 0.08


def test_experiment_without_users_has_all_its_rows(spark):
    rows = [(1, 1 + u % 2, "treatment" if u % 2 else "control", u, u % 3, 5, u % 3 / 5) for u in range(60)]
    units = spark.createDataFrame(
        rows, "exp_id long, exp_group int, side string, user_id long, likes long, views long, ctr double")
    registry = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "aa")], "exp_id long, kind string")
    report = experiments.ab_test_report(units, registry, replicates=20).collect()
    assert sorted((r.exp_id, r.method) for r in report) == sorted((e, m) for e in (1, 2) for m in experiments.METHODS)
    assert {(r.n_control, r.n_treatment) for r in report if r.exp_id == 2} == {(0, 0)}
    assert all(r.control_value is not None and r.statistic is not None for r in report if r.exp_id == 1)
    replicates = experiments.with_every_replicate(experiments.poisson_bootstrap_ctr(units, 5), registry, 5).collect()
    assert sorted((r.exp_id, r.replicate) for r in replicates) == [(e, r) for e in (1, 2, 3) for r in range(5)]
    assert {r.ctr_control is None for r in replicates if r.exp_id != 1} == {True}


def test_subsamples_are_distinct_and_reproducible(spark):
    from feedpulse.operators.resample import dense_index, subsample_draws

    units = spark.createDataFrame([(1, s, u) for s in ("control", "treatment") for u in range(50)],
                                  "exp_id long, side string, user_id long")
    idx = dense_index(units, ["exp_id", "side"], "user_id", spread=4)
    for s in ("control", "treatment"):
        assert sorted(r.idx for r in idx.where(F.col("side") == s).collect()) == list(range(50))
    sizes = spark.createDataFrame([(1, "control", 50), (1, "treatment", 8)], "exp_id long, side string, size long")
    draws = subsample_draws(sizes, "exp_id", 20, 10, seed=5)
    per = draws.groupBy("side", "replicate").agg(F.count("*").alias("n"), F.count_distinct("idx").alias("d"))
    assert {(r.side, r.n, r.d) for r in per.collect()} == {("control", 10, 10), ("treatment", 8, 8)}
    again = subsample_draws(sizes, "exp_id", 20, 10, seed=5, partitions=3)
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))


def test_scalar_formats(spark):
    row = spark.range(1).select(
        rounded_ctr(F.lit(1), F.lit(16)).alias("ctr"), rounded_ctr(F.lit(1), F.lit(0)).alias("none"),
        day_label(F.lit(dt.date(2024, 1, 30))).alias("label"), grouped_int(F.lit(1234567)).alias("n"),
        fixed2(F.lit(0.125)).alias("f"), fixed2(F.lit(None).cast("double")).alias("na")).first()
    assert (row.ctr, row.none, row.label, row.n, row.f, row.na) == (0.062, None, "Tue 30 Jan", "1 234 567", "0.12",
                                                                    "n/a")


def test_repair_uses_nearest_good_days(spark):
    long = spark.createDataFrame([("views", dt.date(2026, 4, 13 + i), v) for i, v in enumerate([100.0, 10.0, 120.0])],
                                 "metric string, event_date date, value double")
    bad = spark.createDataFrame([(dt.date(2026, 4, 14),)], "event_date date")
    got = [r.value for r in series.repair_days(long, bad).orderBy("event_date").collect()]
    assert got == [100.0, 110.0, 120.0]


def test_first_seen_ignores_earlier_users(spark):
    f = [(ts(9, day=DAY - dt.timedelta(days=3)), 1, 10, "view", 0, 20, "iOS"), (ts(9), 1, 10, "view", 0, 20, "iOS"),
         (ts(9), 2, 11, None, 0, 20, "iOS")]
    got = {r.event_date: r.new_users_feed for r in
           kpis.new_users_feed(feed_rows(spark, f), DAY - dt.timedelta(days=1), DAY).collect()}
    assert got == {DAY - dt.timedelta(days=1): 0, DAY: 1}


def test_period_change_against_zero_is_null(spark):
    long = spark.createDataFrame([("m", dt.date(2026, 5, d), v) for d, v in [(1, 0.0), (2, 5.0), (3, 10.0)]],
                                 "metric string, event_date date, value double")
    got = [r.change_day for r in kpis.period_change(long).orderBy("event_date").collect()]
    assert got == [None, None, 100.0]


def test_marks_flags(spark):
    marks = spark.createDataFrame([(1, "flag", dt.date(2026, 5, 2), dt.date(2026, 5, 3), "x")], DAY_MARK_SCHEMA)
    flags = series.period_flag(marks, dt.date(2026, 5, 1), dt.date(2026, 5, 4)).orderBy("event_date").collect()
    assert [r.flag for r in flags] == [0, 1, 1, 0]
    assert math.isclose(sum(r.flag for r in flags), 2)


def test_daily_segments_from_user_table_equal_history_path(spark, tmp_path):
    days = [DAY - dt.timedelta(days=d) for d in range(3)]
    f = [(ts(8, day=days[2]), 1, 10, "view", 0, 20, "iOS"), (ts(8, day=days[1]), 1, 10, "like", None, 21, None),
         (ts(9, day=days[0]), 1, 11, "view", None, None, "Android"), (ts(9, day=days[0]), 4, 11, "view", 1, 30, None)]
    m = [(ts(10, day=days[0]), 4, 1, 1, 30, "iOS"), (ts(10, day=days[0]), 4, 9, 1, 30, "iOS"),
         (ts(11, day=days[1]), 1, 4, 0, 21, "iOS")]
    feed, msgs = feed_rows(spark, f), message_rows(spark, m)
    root = str(tmp_path / "users")
    assert etl.ensure_user_table(spark, feed, msgs, root, days[0]) == days[0]
    fast = etl.segment_counters_from_users(feed, msgs, etl.user_table(spark, root), days[0])
    slow = etl.segment_counters(feed, msgs, days[0], days[0])
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_reports_replace_their_outbox_entries_on_rerun(spark, data_root):
    import os

    from feedpulse.session import job_path, source_tag

    data_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        kpis.run_feed_daily_report(spark, data_dir)
        kpis.run_app_daily_report(spark, data_dir)
    outbox = spark.read.parquet(job_path(spark, "outbox", source_tag(data_dir)))
    assert outbox.groupBy("kind", "key").count().where("count > 1").count() == 0
    assert outbox.where(F.col("kind") == "feed_daily_report").count() == 1
    assert outbox.where(F.col("kind") == "app_digest").count() == 2
    csv = spark.read.option("header", True).csv(job_path(spark, "app_daily_report", source_tag(data_dir), "as_of=2026-05-25"))
    assert csv.columns[0] == "event_date" and csv.count() == 8


def test_user_table_for_an_earlier_day_than_the_stored_one(spark, data_root):
    import os

    from tests.oracle import assert_matches

    data_dir = os.path.join(data_root, "sf0.001")
    etl.run_user_first_seen_merge(spark, data_dir).count()
    earlier = dt.date(2026, 5, 10)
    sql = etl.USER_FIRST_SEEN_MERGE_SQL.replace("DATE '2026-05-24'", "DATE '2026-05-10'")
    assert assert_matches(etl.run_user_first_seen_merge(spark, data_dir, last_day=earlier), data_dir, sql) > 0


def test_histogram_with_a_single_ctr_value_and_null_ctrs(spark):
    units = spark.createDataFrame(
        [(1, 1, "control", 10, 1, 2, 0.5), (1, 2, "treatment", 11, 2, 4, 0.5), (1, 2, "treatment", 12, 1, 0, None)],
        "exp_id long, exp_group int, side string, user_id long, likes long, views long, ctr double")
    registry = spark.createDataFrame([(1, 1, 2)], "exp_id long, control_group int, treatment_group int")
    rows = experiments.ctr_histogram(units, registry).collect()
    assert len(rows) == 40
    assert {(r.lower, r.upper) for r in rows} == {(0.5, 0.5)}
    filled = {(r.exp_group, r.bin): r.users for r in rows if r.users}
    assert filled == {(1, 1): 1, (2, 1): 1}


def test_tests_are_null_when_undefined(spark):
    rows = [(1, "control", 0.2), (1, "treatment", 0.3), (1, "treatment", 0.4),
            (2, "control", 0.5), (2, "control", 0.5), (2, "treatment", 0.5), (2, "treatment", 0.5),
            (3, "control", 0.1), (3, "control", 0.2)]
    obs = spark.createDataFrame(rows, "exp_id long, side string, value double")
    w = {r.exp_id: r for r in welch_test(obs, ["exp_id"]).collect()}
    assert (w[1].t, w[1].df, w[1].p_value) == (None, None, None)
    assert (w[2].t, w[2].p_value) == (None, None) and w[2].n_control == 2
    assert w[3].n_treatment == 0 and w[3].t is None
    m = {r.exp_id: r for r in mann_whitney(obs, ["exp_id"]).collect()}
    assert m[1].u == 2.0 and m[1].p_value is not None
    assert (m[2].z, m[2].p_value) == (None, None)
    assert (m[3].u, m[3].p_value) == (None, None)


def test_outage_bucket_raises_an_alert_with_value_zero(spark):
    as_of = dt.datetime(2026, 5, 20, 2, 15)
    start = dt.datetime(2026, 5, 19)
    rows = []
    for i in range(104):
        t = start + dt.timedelta(minutes=15 * i, seconds=30)
        rows += [(t, 100 + k, 10 + k, "view", 0, 30, "iOS") for k in range(10)]
    check = {r.metric: r for r in monitoring.interval_alert_check(
        feed_rows(spark, rows), message_rows(spark, []), as_of).collect()}
    assert check["views"].bucket == dt.datetime(2026, 5, 20, 2, 0)
    assert check["views"].value == 0.0 and check["views"].is_alert
    assert check["users_feed"].is_alert and not check["messages"].is_alert


def test_ingest_rerun_replaces_its_output(spark, data_root):
    import os

    from feedpulse.session import job_path, source_tag

    data_dir = os.path.join(data_root, "sf0.001")
    first = etl.run_feed_actions_ingest(spark, data_dir).count()
    second = etl.run_feed_actions_ingest(spark, data_dir).count()
    raw = etl.Logs(spark, data_dir).feed.count()
    bad = spark.read.parquet(job_path(spark, "quarantine", source_tag(data_dir), "feed_actions")).count()
    assert first == second and first + bad == raw and bad > 0
