"""Streaming jobs over the two logs: closed bucket metrics and alerts on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import job_path, pin_utc, source_tag, table_path
from feedpulse.streaming.intervals import run_alert_stream, run_bucket_stream, stream_source


def _sources(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    pin_utc(spark)
    return (stream_source(spark, table_path(data_dir, "feed_actions")),
            stream_source(spark, table_path(data_dir, "message_actions")))


def run_stream_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and append each closed quarter-hour bucket once to the bucket table."""
    feed, messages = _sources(spark, data_dir)
    root = job_path(spark, "streams", source_tag(data_dir), "interval_metrics_v3")
    return run_bucket_stream(spark, feed, messages, root)


def run_stream_interval_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket stream with user counts from sketches of fixed size."""
    feed, messages = _sources(spark, data_dir)
    root = job_path(spark, "streams", source_tag(data_dir), "interval_users_approx_v3")
    return run_bucket_stream(spark, feed, messages, root, approx=True)


def run_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each newly closed bucket against its trailing band; every alert is written once."""
    feed, messages = _sources(spark, data_dir)
    root = job_path(spark, "streams", source_tag(data_dir), "alerts_v3")
    return run_alert_stream(spark, feed, messages, root)


# ------------------------------------------------ SQL statements of the results
# What the streams hold once every file has arrived, as DuckDB SQL over views
# named like the tables: late rows dropped, buckets closed by the latest arrival.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_BUCKET = "to_timestamp(floor(epoch(ts) / 900) * 900)"

STREAM_INTERVAL_METRICS_SQL = f"""
WITH ev AS (SELECT {_BUCKET} AS bucket, received_at, user_id AS feed_user,
                   CAST(coalesce({_ACTION} = 'view', false) AS INT) AS v,
                   CAST(coalesce({_ACTION} = 'like', false) AS INT) AS l, NULL::BIGINT AS sender, 0 AS m
            FROM feed_actions
            UNION ALL SELECT {_BUCKET}, received_at, NULL, 0, 0, user_id, 1 FROM message_actions),
last_arrival AS (SELECT max(received_at) AS t FROM ev),
agg AS (SELECT bucket, count(DISTINCT feed_user) AS users_feed, CAST(sum(v) AS BIGINT) AS views,
               CAST(sum(l) AS BIGINT) AS likes, count(DISTINCT sender) AS users_messenger,
               CAST(sum(m) AS BIGINT) AS messages
        FROM ev WHERE received_at <= bucket + INTERVAL 25 MINUTE
        GROUP BY bucket HAVING bucket + INTERVAL 25 MINUTE < (SELECT t FROM last_arrival))
SELECT timezone('UTC', bucket) AS bucket, users_feed, views, likes, users_messenger, messages FROM agg
"""

_UNPIVOT = ", ".join(f"('{m}', CAST({m} AS DOUBLE))" for m in
                     ["users_feed", "views", "likes", "users_messenger", "messages"])

STREAM_ALERTS_SQL = f"""
WITH b AS ({STREAM_INTERVAL_METRICS_SQL}),
cal AS (SELECT x AS bucket FROM generate_series((SELECT min(bucket) FROM b), (SELECT max(bucket) FROM b),
                                                INTERVAL 15 MINUTE) t(x)),
w AS (SELECT cal.bucket, coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views,
             coalesce(likes, 0) AS likes, coalesce(users_messenger, 0) AS users_messenger,
             coalesce(messages, 0) AS messages FROM cal LEFT JOIN b USING (bucket)),
l AS (SELECT w.bucket, kv.metric, kv.value FROM w, LATERAL (VALUES {_UNPIVOT}) kv(metric, value)),
q AS (SELECT *, CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.25) OVER p END AS q25,
                CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.75) OVER p END AS q75
      FROM l WINDOW p AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q25 - 4 * (q75 - q25) AS raw_low, q75 + 4 * (q75 - q25) AS raw_up FROM q),
s AS (SELECT *, avg(raw_low) OVER t AS low, avg(raw_up) OVER t AS up
      FROM r WINDOW t AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT metric, bucket, value, low, up FROM s WHERE value < low OR value > up
"""
