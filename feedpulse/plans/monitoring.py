"""Interval monitoring: quarter-hour metrics, interquartile bands and alerts.

A metric series is a long table ``(keys..., metric, bucket, value)`` on a
complete bucket calendar (0 where a bucket has no events). The band of
bucket t comes from the ``n`` values before it: ``low = q25 - a*IQR`` and
``up = q75 + a*IQR`` with linear-interpolated quartiles, then averaged over
neighbouring buckets - centred (t-2..t+2) for display, trailing (t-2..t)
for judging, the two agree on the newest bucket. Windows are partitioned by
the series keys, so each series is one task however large the event logs
are: the series length is set by the time span, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_timestamp, floor_seconds, interval_seconds, is_like, is_view
from feedpulse.functions.text import clock, fixed2, grouped_int
from feedpulse.operators.calendar import bucket_calendar
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import outbox_rows, write_outbox
from feedpulse.sources.tables import Logs

CHECK_AS_OF = dt.datetime(2026, 5, 20, 10, 15)
SPAN_START = dt.datetime(2026, 3, 2)
SPAN_END = dt.datetime(2026, 5, 25)

METRICS = ["users_feed", "views", "likes", "users_messenger", "messages"]
FEED_METRICS = ["users_feed", "views", "likes"]


# ------------------------------------------------------------ interval counts

def tagged_events(feed: DataFrame, messages: DataFrame | None, start: dt.datetime, end: dt.datetime,
                  seconds: int, visible_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both logs as one row stream: (bucket, feed user, view, like, sender, message) per event, and the columns in ``keep``."""
    def window(df: DataFrame) -> DataFrame:
        cond = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
        if visible_at is not None:
            cond = cond & (F.col("received_at") <= F.lit(visible_at))
        if "event_date" in df.columns:
            last = (end - dt.timedelta(microseconds=1)).date()
            cond = cond & F.col("event_date").between(F.lit(start.date()), F.lit(last))
        return df.where(cond)

    null_id = F.lit(None).cast("bigint")
    f = window(feed).select(floor_seconds("ts", seconds).alias("bucket"), F.col("user_id").alias("feed_user"),
                            is_view().cast("int").alias("v"), is_like().cast("int").alias("l"),
                            null_id.alias("sender"), F.lit(0).alias("m"), *keep)
    if messages is None:
        return f
    m = window(messages).select(floor_seconds("ts", seconds).alias("bucket"), null_id.alias("feed_user"),
                                F.lit(0).alias("v"), F.lit(0).alias("l"), F.col("user_id").alias("sender"),
                                F.lit(1).alias("m"), *keep)
    return f.unionByName(m)


def bucket_metrics(events: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One aggregate over the tagged stream: the five metrics per bucket with events."""
    distinct = (lambda c: F.count_distinct(c)) if exact else (lambda c: F.approx_count_distinct(c, rsd))
    return events.groupBy("bucket").agg(
        distinct("feed_user").alias("users_feed"), F.sum("v").cast("bigint").alias("views"),
        F.sum("l").cast("bigint").alias("likes"), distinct("sender").alias("users_messenger"),
        F.sum("m").cast("bigint").alias("messages"))


def interval_metrics(feed: DataFrame, messages: DataFrame | None, start: dt.datetime, end: dt.datetime,
                     every: str = "15 minutes", visible_at: dt.datetime | None = None) -> DataFrame:
    """Five metrics for every bucket in [start, end), 0 for empty buckets, with date and clock labels."""
    seconds = interval_seconds(every)
    counts = bucket_metrics(tagged_events(feed, messages, start, end, seconds, visible_at))
    cal = bucket_calendar(feed.sparkSession, start, end, seconds)
    out = cal.join(counts, "bucket", "left").fillna(0, subset=METRICS)
    return out.select("bucket", F.to_date("bucket").alias("date"), clock(F.col("bucket")).alias("hour_minutes"),
                      *METRICS)


def check_window(as_of: dt.datetime, seconds: int) -> tuple[dt.datetime, dt.datetime]:
    """From the start of the day before ``as_of`` to the start of the bucket holding it."""
    start = dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=1)
    epoch = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    end = dt.datetime.fromtimestamp(epoch - epoch % seconds, dt.timezone.utc).replace(tzinfo=None)
    return start, end


def to_long(wide: DataFrame, metrics: list[str], keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    cast = wide.select(*keys, "bucket", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot([*keys, "bucket"], metrics, "metric", "value")


# -------------------------------------------------------------------- bands

def iqr_bands(series: DataFrame, keys: list[str], a: float = 4.0, n: int = 5, centred: bool = True,
              smooth: int = 2) -> DataFrame:
    """Adds q25, q75, iqr, raw and smoothed low/up and the previous value per series.

    q25 and q75 are NULL until ``n`` earlier buckets exist; low and up are
    means of the non-NULL raw bounds over t-smooth..t+smooth (centred) or
    t-smooth..t (trailing).
    """
    order = Window.partitionBy(*keys).orderBy("bucket")
    prev = order.rowsBetween(-n, -1)
    full = F.count("value").over(prev) == n
    q25 = F.when(full, F.percentile("value", 0.25).over(prev))
    q75 = F.when(full, F.percentile("value", 0.75).over(prev))
    staged = (series.withColumn("q25", q25).withColumn("q75", q75)
              .withColumn("iqr", F.col("q75") - F.col("q25"))
              .withColumn("raw_low", F.col("q25") - a * F.col("iqr"))
              .withColumn("raw_up", F.col("q75") + a * F.col("iqr"))
              .withColumn("prev_value", F.lag("value", 1).over(order)))
    frame = order.rowsBetween(-smooth, smooth if centred else 0)
    return (staged.withColumn("low", F.avg("raw_low").over(frame))
            .withColumn("up", F.avg("raw_up").over(frame)))


def outside(value: Column, low: Column, up: Column) -> Column:
    """Strictly outside the band; never when a bound is NULL."""
    return F.coalesce((value < low) | (value > up), F.lit(False))


def interval_alert_check(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, a: float = 4.0, n: int = 5,
                         every: str = "15 minutes") -> DataFrame:
    """Judge each metric's latest closed bucket before ``as_of`` against its trailing band.

    Rows received after ``as_of`` are invisible, as they would be to a job
    running at that moment.
    """
    start, end = check_window(as_of, interval_seconds(every))
    wide = interval_metrics(feed, messages, start, end, every, visible_at=as_of)
    bands = iqr_bands(to_long(wide, METRICS), ["metric"], a, n, centred=False)
    latest = F.max("bucket").over(Window.partitionBy("metric"))
    return (bands.withColumn("_latest", latest).where(F.col("bucket") == F.col("_latest"))
            .select("metric", "bucket", "value", "low", "up",
                    outside(F.col("value"), F.col("low"), F.col("up")).alias("is_alert"),
                    "prev_value"))


ARROW_UP = "⬆️"
ARROW_DOWN = "⬇️"


def alert_messages(check: DataFrame, seconds: int = 900) -> DataFrame:
    """Alert texts for the alerting metrics: value, change from the previous bucket and direction."""
    change = F.try_divide(F.col("value"), F.nullif(F.col("prev_value"), F.lit(0.0))) * 100 - 100
    direction = (F.when(F.col("change_pct") > 0, "up").when(F.col("change_pct") < 0, "down").otherwise("flat"))
    arrow = F.when(F.col("direction") == "up", F.lit(" " + ARROW_UP)) \
        .when(F.col("direction") == "down", F.lit(" " + ARROW_DOWN)).otherwise(F.lit(""))
    bucket_end = F.col("bucket") + F.make_dt_interval(secs=F.lit(seconds))
    text = F.concat(clock(F.col("bucket")), F.lit(" - "), clock(bucket_end), F.lit("\n\n"),
                    F.col("metric"), F.lit(": "), grouped_int(F.col("value")), F.lit("\n\n"),
                    F.lit("period ago: "), fixed2(F.col("change_pct")), F.lit("%"), arrow)
    return (check.where("is_alert")
            .withColumn("change_pct", change).withColumn("direction", direction)
            .select("metric", "bucket", F.col("value").cast("bigint").alias("value"), "change_pct", "direction",
                    text.alias("message")))


def anomaly_history(feed: DataFrame, messages: DataFrame, start: dt.datetime, end: dt.datetime,
                    every: str = "15 minutes", a: float = 4.0, n: int = 5) -> DataFrame:
    """Every bucket of every metric judged against its trailing band; the alerting rows."""
    wide = interval_metrics(feed, messages, start, end, every)
    bands = iqr_bands(to_long(wide, METRICS), ["metric"], a, n, centred=False)
    return (bands.where(outside(F.col("value"), F.col("low"), F.col("up")))
            .select("metric", "bucket", "value", "low", "up"))


def display_bands(feed: DataFrame, messages: DataFrame, start: dt.datetime, end: dt.datetime,
                  every: str = "15 minutes", a: float = 4.0, n: int = 5) -> DataFrame:
    """Centred display bands of the five metrics over [start, end)."""
    wide = interval_metrics(feed, messages, start, end, every)
    bands = iqr_bands(to_long(wide, METRICS), ["metric"], a, n, centred=True)
    return bands.select("metric", "bucket", "value", "q25", "q75", "iqr", "low", "up")


SEGMENTS = ("gender", "age", "os")
SERIES = ["dimension", "dimension_value"]


def segment_series(feed: DataFrame, messages: DataFrame | None, start: dt.datetime, end: dt.datetime, every: str, dims: tuple[str, ...],
                   metrics: list[str], visible_at: dt.datetime | None = None, whole_app: bool = False) -> DataFrame:
    """Metrics of every bucket per value of each dimension ('unknown' when NULL), in long form, and of the whole app if asked for.

    Each row's own values count. Rows are reduced to one per bucket, values and user, and only these are dealt out to the dimensions,
    so the logs are read once. A value seen anywhere in the span has all its buckets.
    """
    seconds = interval_seconds(every)
    events = tagged_events(feed, messages, start, end, seconds, visible_at, dims)
    user, sums = ["feed_user", "sender"], [F.sum(c).alias(c) for c in "vlm"]
    reduced = events.groupBy("bucket", *dims, *user).agg(*sums)
    every_value = [(F.lit(d), F.coalesce(F.col(d).cast("string"), F.lit("unknown"))) for d in dims]
    if whole_app:
        every_value.append((F.lit("all"), F.lit("all")))
    dealt = F.inline(F.array(*[F.struct(name.alias("dimension"), value.alias("dimension_value")) for name, value in every_value]))
    per_user = reduced.select("bucket", *user, *"vlm", dealt).groupBy(*SERIES, "bucket", *user).agg(*sums)
    counts = per_user.groupBy(*SERIES, "bucket").agg(
        F.count("feed_user").alias("users_feed"), F.sum("v").alias("views"), F.sum("l").alias("likes"),
        F.count("sender").alias("users_messenger"), F.sum("m").alias("messages"))
    series = counts.select(*SERIES)
    if whole_app:
        series = series.union(feed.sparkSession.range(1).select(F.lit("all"), F.lit("all")))
    buckets = F.sequence(F.lit(start), F.lit(end - dt.timedelta(seconds=seconds)), F.make_dt_interval(secs=F.lit(seconds)))
    grid = series.distinct().withColumn("bucket", F.explode(buckets))
    return to_long(grid.join(counts, [*SERIES, "bucket"], "left").fillna(0, subset=METRICS), metrics, SERIES)


def segment_anomaly_history(feed: DataFrame, start: dt.datetime, end: dt.datetime, dims: tuple[str, ...] = SEGMENTS,
                            every: str = "1 hour", a: float = 4.0, n: int = 5) -> DataFrame:
    """The alert rule over the feed metrics of every segment value of each dimension; the alerting rows."""
    series = segment_series(feed, None, start, end, every, dims, FEED_METRICS)
    bands = iqr_bands(series, [*SERIES, "metric"], a, n, centred=False)
    return (bands.where(outside(F.col("value"), F.col("low"), F.col("up")))
            .select(*SERIES, "metric", "bucket", "value", "low", "up"))


def segment_interval_alerts(feed: DataFrame, start: dt.datetime, end: dt.datetime, segment: str = "os",
                            every: str = "1 hour", a: float = 4.0, n: int = 5) -> DataFrame:
    """As ``segment_anomaly_history`` for one dimension, whose values are in a column of its name."""
    return segment_anomaly_history(feed, start, end, (segment,), every, a, n).select(
        F.col("dimension_value").alias(segment), "metric", "bucket", "value", "low", "up")


def segment_alert_check(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, dims: tuple[str, ...] = SEGMENTS, every: str = "1 hour",
                        a: float = 4.0, n: int = 5) -> DataFrame:
    """Judge the latest closed bucket before ``as_of`` for the whole app and every segment, as ``interval_alert_check`` does for the app."""
    start, end = check_window(as_of, interval_seconds(every))
    series = segment_series(feed, messages, start, end, every, dims, METRICS, visible_at=as_of, whole_app=True)
    bands = iqr_bands(series, [*SERIES, "metric"], a, n, centred=False)
    latest = end - dt.timedelta(seconds=interval_seconds(every))
    return bands.where(F.col("bucket") == F.lit(latest)).select(
        *SERIES, "metric", "bucket", "value", "low", "up", outside(F.col("value"), F.col("low"), F.col("up")).alias("is_alert"), "prev_value")


FEED_DIMENSIONS = ("gender", "age", "country", "city", "os", "source", "user_id", "exp_group", "post_id")
MESSAGE_DIMENSIONS = ("gender", "age", "country", "city", "os", "source", "user_id", "recipient_id")


def alert_drilldown(feed: DataFrame, messages: DataFrame, alerts: DataFrame, every: str = "15 minutes", n: int = 5, places: int = 3) -> DataFrame:
    """For each alert and dimension: the values whose metric moved most in the alert's direction, against the ``n`` buckets before.

    ``alerts`` are rows of ``anomaly_history``, no more than the calendar has buckets. Only the buckets that they need are kept from the logs, and are
    reduced to one row per bucket, dimension value and user before they meet the alerts.
    """
    seconds = interval_seconds(every)
    back = F.explode(F.sequence(F.lit(0), F.lit(n)))
    wanted = alerts.select("metric", "bucket", F.when(F.col("value") > F.col("up"), "up").otherwise("down").alias("direction"), back.alias("back"))
    wanted = wanted.withColumn("at", F.timestamp_seconds(F.unix_seconds("bucket") - F.col("back") * seconds))
    needed = wanted.select("at").distinct()

    def moved(log: DataFrame, dims: tuple[str, ...], metrics: dict[str, Column]) -> DataFrame:
        text = [F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias("dimension_value")) for d in dims]
        rows = log.withColumn("at", floor_seconds("ts", seconds)).join(needed, "at")
        # Equal rows in all but time are counted before they are dealt out to the dimensions.
        flags = rows.groupBy("at", *dims).agg(*[F.sum(flag.cast("bigint")).alias(name) for name, flag in metrics.items()])
        per_user = flags.select("at", F.col("user_id").alias("user"), *metrics, F.inline(F.array(*text))).groupBy(
            "at", *SERIES, "user").agg(*[F.sum(name).alias(name) for name in metrics])
        users = "users_feed" if "views" in metrics else "users_messenger"
        counts = per_user.groupBy("at", *SERIES).agg(F.count("user").alias(users), *[F.sum(name).alias(name) for name in metrics])
        return counts.unpivot(["at", *SERIES], [users, *metrics], "metric", "count").where("count > 0")

    counts = moved(feed, FEED_DIMENSIONS, {"views": is_view(), "likes": is_like()}).unionByName(
        moved(messages, MESSAGE_DIMENSIONS, {"messages": F.lit(True)}))
    key = ["metric", "bucket", "direction", "dimension"]
    summed = counts.join(wanted, ["metric", "at"]).groupBy(*key, "dimension_value").agg(
        F.sum(F.when(F.col("back") == 0, F.col("count")).otherwise(0)).alias("value"),
        F.sum(F.when(F.col("back") > 0, F.col("count")).otherwise(0)).alias("before"))
    excess = summed.withColumn("excess", n * F.col("value") - F.col("before"))
    towards = F.when(F.col("direction") == "up", -F.col("excess")).otherwise(F.col("excess"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(towards, "dimension_value"))
    return excess.withColumn("place", place).where(F.col("place") <= places).select(
        *key, "place", "dimension_value", "value", "before", "excess")


# ------------------------------------------------------------------------ jobs

def run_interval_feed_metrics(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF) -> DataFrame:
    as_of = as_timestamp(as_of)
    start, end = check_window(as_of, 900)
    return interval_metrics(Logs(spark, data_dir).feed, None, start, end,
                            visible_at=as_of).select("bucket", "date", "hour_minutes", *FEED_METRICS)


def run_interval_metrics(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF) -> DataFrame:
    as_of = as_timestamp(as_of)
    start, end = check_window(as_of, 900)
    logs = Logs(spark, data_dir)
    return interval_metrics(logs.feed, logs.messages, start, end, visible_at=as_of)


def run_interval_alert_check(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF, a: float = 4.0,
                             n: int = 5) -> DataFrame:
    """The 15-minute job: judge the latest closed bucket and send alert messages to the outbox."""
    logs = Logs(spark, data_dir)
    check = interval_alert_check(logs.feed, logs.messages, as_timestamp(as_of), a, n).cache()
    send_alerts(spark, data_dir, alert_messages(check))
    return check.drop("prev_value")


def run_interval_alert_check_hourly(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF, a: float = 4.0, n: int = 5) -> DataFrame:
    """The hourly job: judge the latest closed hour of the app and of segments too sparse for quarter hours, and send alert messages."""
    logs = Logs(spark, data_dir)
    check = segment_alert_check(logs.feed, logs.messages, as_timestamp(as_of), a=a, n=n).cache()
    named = F.when(F.col("dimension") == "all", F.col("metric")).otherwise(F.concat("metric", F.lit(" for "), "dimension", F.lit(" "), "dimension_value"))
    send_alerts(spark, data_dir, alert_messages(check.withColumn("metric", named), 3600), "hourly_alert")
    return check.drop("prev_value")


def send_alerts(spark: SparkSession, data_dir: str, messages: DataFrame, kind: str = "interval_alert") -> None:
    """Writes alert texts to the input's outbox, one entry per metric and bucket."""
    key = F.concat(F.col("metric"), F.lit("@"), F.date_format("bucket", "yyyy-MM-dd'T'HHmm"))
    write_outbox(outbox_rows(messages, kind, key, F.to_date("bucket"), F.col("message")),
                 job_path(spark, "outbox", source_tag(data_dir)))


def run_alert_messages(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF) -> DataFrame:
    """The texts of the latest closed bucket's alerts, also sent to the outbox."""
    logs = Logs(spark, data_dir)
    messages = alert_messages(interval_alert_check(logs.feed, logs.messages, as_timestamp(as_of))).cache()
    send_alerts(spark, data_dir, messages)
    return messages


def run_iqr_bands(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    logs = Logs(spark, data_dir)
    return display_bands(logs.feed, logs.messages, as_timestamp(start), as_timestamp(end))


def run_anomaly_history(spark: SparkSession, data_dir: str, every: str = "15 minutes", start=SPAN_START,
                        end=SPAN_END) -> DataFrame:
    logs = Logs(spark, data_dir)
    return anomaly_history(logs.feed, logs.messages, as_timestamp(start), as_timestamp(end), every)


def run_alert_drilldown(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Which users, posts and segments were behind each alert of the history."""
    logs = Logs(spark, data_dir)
    alerts = anomaly_history(logs.feed, logs.messages, as_timestamp(start), as_timestamp(end)).cache()
    return alert_drilldown(logs.feed, logs.messages, alerts)


def run_segment_anomaly_history(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END,
                                every: str = "1 hour") -> DataFrame:
    """Hourly alert history of the feed metrics for every gender, age and os segment."""
    return segment_anomaly_history(Logs(spark, data_dir).feed, as_timestamp(start), as_timestamp(end), every=every)


def run_segment_interval_alerts(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return segment_interval_alerts(Logs(spark, data_dir).feed, as_timestamp(start), as_timestamp(end))


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables, with the default parameters.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"


def _bucket(seconds: int) -> str:
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds})"


def _interval_sql(start: str, end: str, seconds: int, visible: str | None) -> str:
    vis = f"AND received_at <= TIMESTAMPTZ '{visible}+00'" if visible else ""
    return f"""
WITH cal AS (SELECT b AS bucket FROM generate_series(TIMESTAMPTZ '{start}+00', TIMESTAMPTZ '{end}+00'
                                                     - INTERVAL {seconds} SECOND, INTERVAL {seconds} SECOND) t(b)),
ev AS (SELECT {_bucket(seconds)} AS bucket, user_id AS feed_user,
              CAST(coalesce({_ACTION} = 'view', false) AS INT) AS v,
              CAST(coalesce({_ACTION} = 'like', false) AS INT) AS l, NULL::BIGINT AS sender, 0 AS m
       FROM feed_actions WHERE ts >= TIMESTAMPTZ '{start}+00' AND ts < TIMESTAMPTZ '{end}+00' {vis}
       UNION ALL
       SELECT {_bucket(seconds)}, NULL, 0, 0, user_id, 1
       FROM message_actions WHERE ts >= TIMESTAMPTZ '{start}+00' AND ts < TIMESTAMPTZ '{end}+00' {vis}),
agg AS (SELECT bucket, count(DISTINCT feed_user) AS users_feed, sum(v) AS views, sum(l) AS likes,
               count(DISTINCT sender) AS users_messenger, sum(m) AS messages FROM ev GROUP BY 1)
SELECT timezone('UTC', cal.bucket) AS bucket, CAST(timezone('UTC', cal.bucket) AS DATE) AS date, strftime(timezone('UTC', cal.bucket), '%H:%M')
         AS hour_minutes,
       CAST(coalesce(users_feed, 0) AS BIGINT) AS users_feed, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, CAST(coalesce(users_messenger, 0) AS BIGINT) AS users_messenger,
       CAST(coalesce(messages, 0) AS BIGINT) AS messages
FROM cal LEFT JOIN agg USING (bucket)
"""


INTERVAL_METRICS_SQL = _interval_sql("2026-05-19 00:00:00", "2026-05-20 10:15:00", 900, "2026-05-20 10:15:00")
INTERVAL_FEED_METRICS_SQL = f"""
SELECT bucket, date, hour_minutes, users_feed, views, likes FROM ({INTERVAL_METRICS_SQL})
"""

_UNPIVOT = ", ".join(f"('{m}', CAST({m} AS DOUBLE))" for m in METRICS)


def _bands_sql(wide: str, keys: str, centred: bool) -> str:
    part = f"PARTITION BY {keys}"
    follow = "2 FOLLOWING" if centred else "CURRENT ROW"
    return f"""
WITH w AS ({wide}),
l AS (SELECT w.*, kv.metric, kv.value FROM w, LATERAL (VALUES {_UNPIVOT}) kv(metric, value)),
q AS (SELECT *, CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.25) OVER p END AS q25,
                CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.75) OVER p END AS q75,
                lag(value, 1) OVER o AS prev_value
      FROM l WINDOW p AS ({part} ORDER BY bucket ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                    o AS ({part} ORDER BY bucket)),
r AS (SELECT *, q75 - q25 AS iqr, q25 - 4 * (q75 - q25) AS raw_low, q75 + 4 * (q75 - q25) AS raw_up FROM q)
SELECT *, avg(raw_low) OVER s AS low, avg(raw_up) OVER s AS up
FROM r WINDOW s AS ({part} ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND {follow})
"""


IQR_BANDS_SQL = f"""
SELECT metric, bucket, value, q25, q75, iqr, low, up
FROM ({_bands_sql(_interval_sql('2026-03-02 00:00:00', '2026-05-25 00:00:00', 900, None), 'metric', True)})
"""

ANOMALY_HISTORY_SQL = f"""
SELECT metric, bucket, value, low, up
FROM ({_bands_sql(_interval_sql('2026-03-02 00:00:00', '2026-05-25 00:00:00', 900, None), 'metric', False)})
WHERE value < low OR value > up
"""

INTERVAL_ALERT_CHECK_SQL = f"""
WITH b AS ({_bands_sql(INTERVAL_METRICS_SQL, 'metric', False)})
SELECT metric, bucket, value, low, up, coalesce(value < low OR value > up, false) AS is_alert
FROM b WHERE bucket = (SELECT max(bucket) FROM b)
"""

_HOURLY = f"""
SELECT coalesce(CAST(gender AS VARCHAR), 'unknown') AS gender, coalesce(CAST(age AS VARCHAR), 'unknown') AS age, coalesce(os, 'unknown') AS os,
       {_bucket(3600)} AS bucket, received_at, user_id"""

INTERVAL_ALERT_CHECK_HOURLY_SQL = f"""
WITH b AS ({_bands_sql(f"""
WITH ev AS ({_HOURLY} AS feed_user, {_ACTION} AS act, NULL AS sender FROM feed_actions
            UNION ALL {_HOURLY.replace("user_id", "NULL")}, NULL, user_id FROM message_actions),
seen AS (SELECT * FROM ev WHERE received_at <= TIMESTAMPTZ '2026-05-20 10:15:00+00'
                            AND bucket BETWEEN TIMESTAMPTZ '2026-05-19 00:00:00+00' AND TIMESTAMPTZ '2026-05-20 09:00:00+00'),
s AS (SELECT seen.*, dimension, dimension_value FROM seen,
             LATERAL (VALUES ('all', 'all'), ('gender', gender), ('age', age), ('os', os)) v(dimension, dimension_value)),
n AS (SELECT dimension, dimension_value, bucket, count(DISTINCT feed_user) AS users_feed, count(*) FILTER (WHERE act = 'view') AS views,
             count(*) FILTER (WHERE act = 'like') AS likes, count(DISTINCT sender) AS users_messenger, count(sender) AS messages FROM s GROUP BY 1, 2, 3),
g AS (SELECT dimension, dimension_value, h AS bucket FROM (SELECT dimension, dimension_value FROM n UNION SELECT 'all', 'all'),
             generate_series(TIMESTAMPTZ '2026-05-19 00:00:00+00', TIMESTAMPTZ '2026-05-20 09:00:00+00', INTERVAL 1 HOUR) t(h))
SELECT dimension, dimension_value, bucket, coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(users_messenger, 0) AS users_messenger, coalesce(messages, 0) AS messages
FROM g LEFT JOIN n USING (dimension, dimension_value, bucket)""", 'dimension, dimension_value, metric', False)})
SELECT dimension, dimension_value, metric, timezone('UTC', bucket) AS bucket, value, low, up, coalesce(value < low OR value > up, false) AS is_alert
FROM b WHERE bucket = (SELECT max(bucket) FROM b)
"""


def _segment_alerts_sql(dim: str) -> str:
    """Trailing-band alerts of hourly feed metrics per value of ``dim`` (column ``seg``)."""
    return f"""
WITH ev AS (SELECT coalesce(CAST({dim} AS VARCHAR), 'unknown') AS seg, {_bucket(3600)} AS bucket, user_id,
                   CAST(coalesce({_ACTION} = 'view', false) AS INT) AS v,
                   CAST(coalesce({_ACTION} = 'like', false) AS INT) AS l
            FROM feed_actions WHERE ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-05-25 00:00:00+00'),
agg AS (SELECT seg, bucket, count(DISTINCT user_id) AS users_feed, sum(v) AS views, sum(l) AS likes FROM ev GROUP BY 1, 2),
grid AS (SELECT o.seg, b AS bucket FROM (SELECT DISTINCT seg FROM agg) o,
         generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-05-24 23:00:00+00', INTERVAL 1 HOUR) t(b)),
w AS (SELECT grid.seg, grid.bucket, coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views,
             coalesce(likes, 0) AS likes FROM grid LEFT JOIN agg USING (seg, bucket)),
l AS (SELECT w.seg, w.bucket, kv.metric, kv.value FROM w,
      LATERAL (VALUES ('users_feed', CAST(users_feed AS DOUBLE)), ('views', CAST(views AS DOUBLE)),
                      ('likes', CAST(likes AS DOUBLE))) kv(metric, value)),
q AS (SELECT *, CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.25) OVER p END AS q25,
                CASE WHEN count(value) OVER p = 5 THEN quantile_cont(value, 0.75) OVER p END AS q75
      FROM l WINDOW p AS (PARTITION BY seg, metric ORDER BY bucket ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q25 - 4 * (q75 - q25) AS raw_low, q75 + 4 * (q75 - q25) AS raw_up FROM q),
s AS (SELECT *, avg(raw_low) OVER t AS low, avg(raw_up) OVER t AS up
      FROM r WINDOW t AS (PARTITION BY seg, metric ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT seg, metric, timezone('UTC', bucket) AS bucket, value, low, up FROM s WHERE value < low OR value > up
"""


SEGMENT_INTERVAL_ALERTS_SQL = f"""
SELECT seg AS os, metric, bucket, value, low, up FROM ({_segment_alerts_sql('os')})
"""

SEGMENT_ANOMALY_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, seg AS dimension_value, metric, bucket, value, low, up "
    f"FROM ({_segment_alerts_sql(d)})" for d in ("gender", "age", "os"))

ALERT_MESSAGES_SQL = f"""
WITH b AS ({_bands_sql(INTERVAL_METRICS_SQL, 'metric', False)}),
c AS (SELECT metric, bucket, value, prev_value, value / nullif(prev_value, 0) * 100 - 100 AS change_pct
      FROM b WHERE bucket = (SELECT max(bucket) FROM b) AND (value < low OR value > up)),
d AS (SELECT *, CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction FROM c)
SELECT metric, bucket, CAST(value AS BIGINT) AS value, change_pct, direction,
       strftime(bucket, '%H:%M') || ' - ' || strftime(bucket + INTERVAL 15 MINUTE, '%H:%M') || chr(10) || chr(10) ||
       metric || ': ' || replace(format('{{:,}}', CAST(value AS BIGINT)), ',', ' ') || chr(10) || chr(10) ||
       'period ago: ' || coalesce(printf('%.2f', round_even(change_pct, 2)), 'n/a') || '%' ||
       CASE direction WHEN 'up' THEN ' {ARROW_UP}' WHEN 'down' THEN ' {ARROW_DOWN}' ELSE '' END AS message
FROM d
"""


def _drilldown_rows_sql(log: str, metrics: dict[str, tuple[str, str]], dims: tuple[str, ...]) -> str:
    """The metrics per bucket and value of each dimension: an aggregate and the rows that it counts."""
    return " UNION ALL ".join(
        f"SELECT '{metric}' AS metric, '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'unknown') AS dimension_value, timezone('UTC', {_bucket(900)}) AS slot, {count} AS c "
        f"FROM {log} WHERE {rows} GROUP BY ALL" for metric, (count, rows) in metrics.items() for d in dims)


ALERT_DRILLDOWN_SQL = f"""
WITH al AS ({ANOMALY_HISTORY_SQL}),
c AS ({_drilldown_rows_sql("feed_actions", {"users_feed": ("count(DISTINCT user_id)", "true"), "views": ("count(*)", f"{_ACTION} = 'view'"),
                                            "likes": ("count(*)", f"{_ACTION} = 'like'")}, FEED_DIMENSIONS)}
      UNION ALL {_drilldown_rows_sql("message_actions", {"users_messenger": ("count(DISTINCT user_id)", "true"), "messages": ("count(*)", "true")}, MESSAGE_DIMENSIONS)}),
s AS (SELECT metric, bucket, CASE WHEN value > up THEN 'up' ELSE 'down' END AS direction, dimension, dimension_value,
             CAST(coalesce(sum(c) FILTER (WHERE slot = bucket), 0) AS BIGINT) AS value, CAST(coalesce(sum(c) FILTER (WHERE slot < bucket), 0) AS BIGINT) AS before
      FROM al JOIN c USING (metric) WHERE slot BETWEEN bucket - INTERVAL 75 MINUTE AND bucket GROUP BY metric, bucket, al.value, up, dimension, dimension_value),
e AS (SELECT *, 5 * value - before AS excess FROM s)
SELECT metric, bucket, direction, dimension,
       CAST(row_number() OVER (PARTITION BY metric, bucket, dimension ORDER BY CASE direction WHEN 'up' THEN -excess ELSE excess END, dimension_value) AS INT) AS place,
       dimension_value, value, before, excess
FROM e QUALIFY place <= 3
"""
