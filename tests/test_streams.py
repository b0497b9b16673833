"""Streams across a stop and restart equal the batch statement over all rows."""

import datetime as dt
import os

import duckdb

from feedpulse.plans.streams import STREAM_ALERTS_SQL, STREAM_INTERVAL_METRICS_SQL
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.streaming.intervals import closed_totals, run_alert_stream, run_bucket_stream, stream_source
from tests.oracle import assert_matches, duck


def split_by_arrival(src: str, dst: str) -> None:
    """Copies both logs into folders of two files each, cut at the median arrival time."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cut = con.execute(f"SELECT quantile_disc(received_at, 0.5) FROM read_parquet('{src}/feed_actions.parquet')") \
        .fetchall()[0][0]
    for table in ("feed_actions", "message_actions"):
        os.makedirs(f"{dst}/{table}", exist_ok=True)
        for part, cond in (("a", "<="), ("b", ">")):
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{table}.parquet') "
                        f"WHERE received_at {cond} TIMESTAMPTZ '{cut.isoformat()}' ORDER BY received_at) "
                        f"TO '{dst}/{table}/part-{part}.parquet' (FORMAT parquet)")


def stage(staged: str, live: str, part: str) -> None:
    for table in ("feed_actions", "message_actions"):
        os.makedirs(f"{live}/{table}", exist_ok=True)
        os.link(f"{staged}/{table}/part-{part}.parquet", f"{live}/{table}/part-{part}.parquet")


def test_bucket_and_alert_streams_survive_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    staged, live, out = str(tmp_path / "staged"), str(tmp_path / "live"), str(tmp_path / "out")
    split_by_arrival(src, staged)
    stage(staged, live, "a")
    feed, msgs = f"{live}/feed_actions", f"{live}/message_actions"
    first = run_bucket_stream(spark, feed, msgs, f"{out}/buckets").count()
    run_alert_stream(spark, feed, msgs, f"{out}/alerts").count()
    stage(staged, live, "b")
    buckets = run_bucket_stream(spark, feed, msgs, f"{out}/buckets")
    alerts = run_alert_stream(spark, feed, msgs, f"{out}/alerts")
    assert 0 < first < buckets.count()
    assert buckets.select("bucket").distinct().count() == buckets.count()
    assert assert_matches(buckets, src, STREAM_INTERVAL_METRICS_SQL) == len(duck(src, STREAM_INTERVAL_METRICS_SQL))
    assert alerts.select("metric", "bucket").distinct().count() == alerts.count()
    assert_matches(alerts, src, STREAM_ALERTS_SQL)
    outbox = spark.read.parquet(f"{out}/alerts/outbox")
    assert outbox.count() == outbox.select("key").distinct().count() == alerts.count()


def log_row(second: int, user: int, received: int, **more) -> dict:
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return {"ts": start + dt.timedelta(seconds=second), "user_id": user, "received_at": start + dt.timedelta(seconds=received), **more}


def test_on_time_rows_count_whatever_file_brings_them(spark, tmp_path):
    """Two files share a second, and the message log lags behind the feed; both across restarts."""
    feed, msgs, out = (str(tmp_path / name) for name in ("feed", "messages", "out"))

    def add(path, schema, *rows):
        filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(filled, schema).coalesce(1).write.mode("append").parquet(path)

    view = {"post_id": 1, "action": "view"}
    add(feed, FEED_SCHEMA, log_row(10, 1, 20, **view))
    add(msgs, MESSAGE_SCHEMA, log_row(5, 8, 6))
    assert run_bucket_stream(spark, feed, msgs, out).count() == 0
    add(feed, FEED_SCHEMA, log_row(11, 2, 20, **view), log_row(12, 3, 1501, **view), log_row(2000, 4, 2001, **view))
    assert [tuple(r)[1:] for r in run_bucket_stream(spark, feed, msgs, out).collect()] == [(2, 2, 0, 1, 1)]
    add(msgs, MESSAGE_SCHEMA, log_row(30, 9, 31))
    assert [tuple(r)[1:] for r in run_bucket_stream(spark, feed, msgs, out).collect()] == [(2, 2, 0, 2, 2)]


def test_partial_results_of_old_buckets_are_dropped(spark, data_root, tmp_path):
    """One file a day, one batch a file: what is kept stays small, and totals and alerts are those of the whole logs."""
    src = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    wanted = "received_at >= TIMESTAMPTZ '2026-04-01' AND received_at < TIMESTAMPTZ '2026-04-07'"
    for table in ("feed_actions", "message_actions"):
        os.makedirs(tmp_path / "whole", exist_ok=True)
        os.makedirs(tmp_path / table)
        rows = f"SELECT * FROM read_parquet('{src}/{table}.parquet') WHERE {wanted}"
        con.execute(f"COPY ({rows}) TO '{tmp_path}/whole/{table}.parquet' (FORMAT parquet)")
        for day in range(1, 7):
            con.execute(f"COPY ({rows} AND CAST(received_at AS DATE) = DATE '2026-04-0{day}') TO '{tmp_path}/{table}/{day}.parquet' (FORMAT parquet)")
            os.utime(tmp_path / table / f"{day}.parquet", (day, day))
    for table in ("experiments", "day_marks"):
        con.execute(f"COPY (FROM read_parquet('{src}/{table}.parquet')) TO '{tmp_path}/whole/{table}.parquet' (FORMAT parquet)")
    out = str(tmp_path / "out")
    alerts = run_alert_stream(spark, str(tmp_path / "feed_actions"), str(tmp_path / "message_actions"), out, max_files=1,
                              keep=dt.timedelta(hours=6))
    assert_matches(alerts, str(tmp_path / "whole"), STREAM_ALERTS_SQL)
    assert_matches(closed_totals(spark, f"{out}/buckets"), str(tmp_path / "whole"), STREAM_INTERVAL_METRICS_SQL)
    kept = spark.read.parquet(f"{out}/parts").groupBy("slot").agg({"bucket": "min"}).collect()
    assert len(kept) == 2 and min(row[1] for row in kept) > dt.datetime(2026, 4, 3)


def test_sketched_users_are_near_exact_ones(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    paths = [stream_source(spark, f"{src}/{name}.parquet") for name in ("feed_actions", "message_actions")]
    exact, near = (run_bucket_stream(spark, *paths, str(tmp_path / str(approx)), approx=approx).toPandas().set_index("bucket").sort_index()
                   for approx in (False, True))
    assert (exact.index == near.index).all() and (exact[["views", "likes", "messages"]] == near[["views", "likes", "messages"]]).all().all()
    assert ((exact - near).abs() <= 1 + 0.05 * exact).all().all()
