"""Daily KPIs and the two daily reports (feed report and ten-metric app report).

All counts are per UTC day of ``ts``. Actions are matched trimmed and
case-insensitive; NULL or unknown actions are neither views nor likes but
still make a user or post active. Repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, on_days, rounded_ctr, utc_day
from feedpulse.functions.text import day_label, fixed2, grouped_int, short_decimal
from feedpulse.operators.calendar import day_calendar, fill_calendar
from feedpulse.operators.users import first_day_counts, first_seen_counts
from feedpulse.plans.etl import current_users
from feedpulse.plans.posts import current_posts
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import export_csv, outbox_rows, write_outbox
from feedpulse.sources.tables import Logs

SPAN_FIRST = dt.date(2026, 3, 2)
SPAN_LAST = dt.date(2026, 5, 24)
REPORT_AS_OF = dt.date(2026, 5, 25)
NEW_FIRST = dt.date(2026, 5, 17)

APP_METRICS = ["dau_feed", "dau_mes", "new_users_feed", "new_users_mes", "views", "likes", "ctr",
               "active_posts", "new_posts", "messages_sent"]


# ---------------------------------------------------------------- feed KPIs

def feed_day_counts(feed: DataFrame, first_day: dt.date, last_day: dt.date, exact: bool = True,
                    rsd: float = 0.01, posts: bool = False) -> DataFrame:
    """Per day with feed rows: dau, views, likes (and active_posts); one aggregate."""
    users = (F.count_distinct("user_id") if exact else F.approx_count_distinct("user_id", rsd)).alias("dau")
    aggs = [users, F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]
    if posts:
        aggs.append(F.count_distinct("post_id").alias("active_posts"))
    return (on_days(feed, first_day, last_day)
            .groupBy(utc_day("ts").alias("event_date")).agg(*aggs))


def feed_daily_kpis(feed: DataFrame, as_of: dt.date, days: int = 7, exact: bool = True,
                    rsd: float = 0.01) -> DataFrame:
    """DAU, views, likes and CTR (3 decimals, ties to even) for each of the last ``days`` days."""
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    counts = feed_day_counts(feed, first, last, exact=exact, rsd=rsd)
    out = fill_calendar(day_calendar(feed.sparkSession, first, last), counts, "event_date",
                        ["dau", "views", "likes"])
    return out.select("event_date", "dau", "views", "likes", rounded_ctr().alias("ctr"))


def feed_digest_text(kpis: DataFrame) -> DataFrame:
    """Adds ``digest``: the text of the latest day's four KPIs, NULL on other days."""
    latest = F.max("event_date").over(Window.partitionBy(F.lit(0)))
    text = F.concat(F.lit("Key feed metrics for "), day_label(F.col("event_date")), F.lit("\n"), _kpi_lines())
    return kpis.withColumn("digest", F.when(F.col("event_date") == latest, text))


def _kpi_lines() -> F.Column:
    return F.concat(
        F.lit("DAU: "), grouped_int(F.col("dau")), F.lit("\n"),
        F.lit("Views: "), grouped_int(F.col("views")), F.lit("\n"),
        F.lit("Likes: "), grouped_int(F.col("likes")), F.lit("\n"),
        F.lit("CTR: "), short_decimal(F.col("ctr")))


def segment_daily_report(feed: DataFrame, as_of: dt.date, segment: str = "os", days: int = 7) -> DataFrame:
    """The feed KPIs of the last ``days`` days per value of ``segment``, with a digest of the latest day for each.

    The value on each row counts, so a user can be in several segments. A segment seen on any of the days has a row for each.
    """
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    rows = on_days(feed, first, last).withColumn(segment, F.coalesce(F.col(segment).cast("string"), F.lit("unknown")))
    counts = rows.groupBy(segment, utc_day("ts").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"), F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    every = counts.select(segment).distinct().withColumn("event_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    filled = every.join(counts, [segment, "event_date"], "left").fillna(0, subset=["dau", "views", "likes"])
    text = F.concat(F.lit("Key feed metrics for "), F.col(segment), F.lit(", "), day_label(F.col("event_date")), F.lit("\n\n"), _kpi_lines())
    return filled.withColumn("ctr", rounded_ctr()).select(
        segment, "event_date", "dau", "views", "likes", "ctr", F.when(F.col("event_date") == F.lit(last), text).alias("digest"))


def daily_active_posts(feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct posts with any feed action per day, 0 on days without rows."""
    counts = (on_days(feed, first_day, last_day)
              .groupBy(utc_day("ts").alias("event_date"))
              .agg(F.count_distinct("post_id").alias("active_posts")))
    return fill_calendar(day_calendar(feed.sparkSession, first_day, last_day), counts, "event_date",
                         ["active_posts"])


def messenger_daily_kpis(messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct senders and messages sent per day; receiving does not make a user active."""
    counts = (on_days(messages, first_day, last_day)
              .groupBy(utc_day("ts").alias("event_date"))
              .agg(F.count_distinct("user_id").alias("dau_mes"), F.count(F.lit(1)).alias("messages_sent")))
    return fill_calendar(day_calendar(messages.sparkSession, first_day, last_day), counts, "event_date",
                         ["dau_mes", "messages_sent"])


def new_users_feed(feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return first_seen_counts(feed, "user_id", first_day, last_day, "new_users_feed")


def new_users_messenger(messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return first_seen_counts(messages, "user_id", first_day, last_day, "new_users_mes")


def new_posts(feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return first_seen_counts(feed, "post_id", first_day, last_day, "new_posts")


@dataclass(frozen=True)
class FirstSeen:
    """Stored tables of users (first_feed_day, first_message_day) and posts (first_day), merged at least up to the last day asked for."""

    users: DataFrame
    posts: DataFrame

    def new_users_feed(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        return first_day_counts(self.users, "first_feed_day", first_day, last_day, "new_users_feed")

    def new_users_messenger(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        return first_day_counts(self.users, "first_message_day", first_day, last_day, "new_users_mes")

    def new_posts(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        return first_day_counts(self.posts, "first_day", first_day, last_day, "new_posts")


def app_daily_metrics(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date,
                      seen: FirstSeen | None = None) -> DataFrame:
    """The ten daily app metrics on a complete calendar (0 on days without rows).

    Each input is reduced to one row per day before the joins, so the joins
    only ever see day-sized tables. With the stored tables in ``seen``, only the asked days of the logs are read.
    """
    spark = feed.sparkSession
    feed_counts = feed_day_counts(feed, first_day, last_day, posts=True).withColumnRenamed("dau", "dau_feed")
    out = day_calendar(spark, first_day, last_day)
    days = first_day, last_day
    new = (seen.new_users_feed(*days), seen.new_users_messenger(*days), seen.new_posts(*days)) if seen else (
        new_users_feed(feed, *days), new_users_messenger(messages, *days), new_posts(feed, *days))
    for part in (feed_counts, messenger_daily_kpis(messages, *days), *new):
        out = out.join(part, "event_date", "left")
    counters = [m for m in APP_METRICS if m != "ctr"]
    out = out.fillna(0, subset=counters)
    return out.select("event_date", "dau_feed", "dau_mes", "new_users_feed", "new_users_mes", "views",
                      "likes", rounded_ctr().alias("ctr"), "active_posts", "new_posts", "messages_sent")


def app_daily_report(feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = 8, seen: FirstSeen | None = None) -> DataFrame:
    """The ten metrics for the last ``days`` complete days before ``as_of``."""
    return app_daily_metrics(feed, messages, as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1), seen)


# ------------------------------------------------------------- long form

def metric_series(report: DataFrame, metrics: list[str] = APP_METRICS) -> DataFrame:
    """Wide daily table to (event_date, metric, value double)."""
    wide = report.select("event_date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot("event_date", metrics, "metric", "value")


def period_change(long: DataFrame, lags: tuple[int, int] = (1, 7)) -> DataFrame:
    """Percent change against ``lags`` rows earlier on a gap-free daily series per metric.

    NULL when the earlier day is outside the series, or its value is 0 or NULL.
    """
    w = Window.partitionBy("metric").orderBy("event_date")
    day, week = lags

    def change(k: int) -> F.Column:
        prev = F.lag("value", k).over(w)
        return F.try_divide(F.col("value"), F.nullif(prev, F.lit(0.0))) * 100 - 100

    return long.select("event_date", "metric", "value", change(day).alias("change_day"),
                       change(week).alias("change_week"))


# Labels and order of the two app digests.
AUDIENCE_BLOCKS = [("DAU feed", "dau_feed"), ("DAU messenger", "dau_mes"),
                   ("New feed users", "new_users_feed"), ("New messenger users", "new_users_mes")]
ACTIVITY_BLOCKS = [("Views", "views"), ("Likes", "likes"), ("CTR", "ctr"), ("Active posts", "active_posts"),
                   ("New posts", "new_posts"), ("Messages sent", "messages_sent")]


def app_digest(report: DataFrame) -> DataFrame:
    """Audience and activity texts of the report's latest day with day and week changes."""
    changes = period_change(metric_series(report))
    spark = report.sparkSession
    blocks = [(kind, i, label, metric)
              for kind, spec in (("audience", AUDIENCE_BLOCKS), ("activity", ACTIVITY_BLOCKS))
              for i, (label, metric) in enumerate(spec)]
    layout = spark.createDataFrame(blocks, "kind string, pos int, label string, metric string")
    latest = (changes.withColumn("_last", F.max("event_date").over(Window.partitionBy(F.lit(0))))
              .where(F.col("event_date") == F.col("_last")).drop("_last"))
    value_text = F.when(F.col("metric") == "ctr", short_decimal(F.col("value"))) \
        .otherwise(grouped_int(F.col("value")))
    block = F.concat(F.col("label"), F.lit(": "), value_text, F.lit("\n"),
                     F.lit("day ago: "), fixed2(F.col("change_day")), F.lit("%\n"),
                     F.lit("week ago: "), fixed2(F.col("change_week")), F.lit("%\n\n"))
    parts = F.broadcast(layout).join(latest, "metric").select("kind", "event_date", "pos", block.alias("block"))
    head = F.when(F.col("kind") == "audience", F.lit("Audience data for ")).otherwise(F.lit("Activity data for "))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "block")))
    return (parts.groupBy("kind", "event_date")
            .agg(ordered.alias("blocks"))
            .select("kind", "event_date",
                    F.concat(head, day_label(F.col("event_date")), F.lit("\n\n"),
                             F.array_join(F.transform("blocks", lambda b: b["block"]), "")).alias("text")))


# ------------------------------------------------------------------ jobs

def _report(spark: SparkSession, data_dir: str, as_of: dt.date | str) -> DataFrame:
    """The eight-day report from eight days of both logs and the stored tables of users and posts, which it first brings up to date."""
    logs, as_of = Logs(spark, data_dir), as_date(as_of)
    seen = FirstSeen(current_users(spark, data_dir, as_of - dt.timedelta(days=1)), current_posts(spark, data_dir))
    return app_daily_report(logs.feed, logs.messages, as_of, seen=seen)


def run_feed_daily_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    """Daily feed report: seven days of KPIs plus the latest day's digest, sent to the outbox."""
    as_of = as_date(as_of)
    logs = Logs(spark, data_dir)
    report = feed_digest_text(feed_daily_kpis(logs.feed, as_of)).cache()
    latest = report.where(F.col("digest").isNotNull())
    write_outbox(outbox_rows(latest, "feed_daily_report", F.col("event_date"), F.col("event_date"),
                             F.col("digest")), job_path(spark, "outbox", source_tag(data_dir)))
    return report


def run_segment_daily_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    """Daily report per os: seven days of KPIs, and a digest for each segment's owner in the outbox."""
    report = segment_daily_report(Logs(spark, data_dir).feed, as_date(as_of)).cache()
    key = F.concat_ws("@", "os", "event_date")
    write_outbox(outbox_rows(report.where(F.col("digest").isNotNull()), "segment_daily_report", key, F.col("event_date"), F.col("digest")),
                 job_path(spark, "outbox", source_tag(data_dir)))
    return report


def run_feed_daily_kpis_approx(spark: SparkSession, data_dir: str,
                               as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    """Seven days of feed KPIs with HyperLogLog++ DAU (1% relative standard deviation)."""
    return feed_daily_kpis(Logs(spark, data_dir).feed, as_date(as_of), exact=False, rsd=0.01)


def run_daily_active_posts(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST, last_day=SPAN_LAST) -> DataFrame:
    return daily_active_posts(Logs(spark, data_dir).feed, as_date(first_day), as_date(last_day))


def run_messenger_daily_kpis(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST,
                             last_day=SPAN_LAST) -> DataFrame:
    return messenger_daily_kpis(Logs(spark, data_dir).messages, as_date(first_day), as_date(last_day))


def run_new_users_feed(spark: SparkSession, data_dir: str, first_day=NEW_FIRST, last_day=SPAN_LAST) -> DataFrame:
    users = current_users(spark, data_dir, as_date(last_day))
    return first_day_counts(users, "first_feed_day", as_date(first_day), as_date(last_day), "new_users_feed")


def run_new_users_messenger(spark: SparkSession, data_dir: str, first_day=NEW_FIRST,
                            last_day=SPAN_LAST) -> DataFrame:
    users = current_users(spark, data_dir, as_date(last_day))
    return first_day_counts(users, "first_message_day", as_date(first_day), as_date(last_day), "new_users_mes")


def run_new_posts(spark: SparkSession, data_dir: str, first_day=NEW_FIRST, last_day=SPAN_LAST) -> DataFrame:
    return first_day_counts(current_posts(spark, data_dir), "first_day", as_date(first_day), as_date(last_day), "new_posts")


def run_app_daily_metrics(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST, last_day=SPAN_LAST) -> DataFrame:
    logs = Logs(spark, data_dir)
    return app_daily_metrics(logs.feed, logs.messages, as_date(first_day), as_date(last_day))


def run_app_daily_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    """Daily app report: eight days of ten metrics, exported as CSV, digests sent to the outbox."""
    report = _report(spark, data_dir, as_of).cache()
    export_csv(report.orderBy("event_date"), job_path(spark, "app_daily_report", source_tag(data_dir), f"as_of={as_date(as_of)}"))
    digest = app_digest(report)
    write_outbox(outbox_rows(digest, "app_digest", F.concat(F.col("kind"), F.lit("@"), F.col("event_date")),
                             F.col("event_date"), F.col("text")), job_path(spark, "outbox", source_tag(data_dir)))
    return report


def run_period_change(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST, last_day=SPAN_LAST) -> DataFrame:
    logs = Logs(spark, data_dir)
    metrics = app_daily_metrics(logs.feed, logs.messages, as_date(first_day), as_date(last_day))
    return period_change(metric_series(metrics))


def run_report_metric_series(spark: SparkSession, data_dir: str, as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    return metric_series(_report(spark, data_dir, as_of))


def run_app_digest(spark: SparkSession, data_dir: str, as_of: dt.date | str = REPORT_AS_OF) -> DataFrame:
    return app_digest(_report(spark, data_dir, as_of))


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables, stating the same results with
# the default parameters; the tests compare the jobs with them.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"

DAILY_ACTIVE_POSTS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '2026-03-02', DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
agg AS (SELECT {_DAY} AS event_date, count(DISTINCT post_id) AS active_posts
        FROM feed_actions GROUP BY 1)
SELECT cal.event_date, CAST(coalesce(active_posts, 0) AS BIGINT) AS active_posts
FROM cal LEFT JOIN agg USING (event_date)
"""

MESSENGER_DAILY_KPIS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '2026-03-02', DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
agg AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau_mes, count(*) AS messages_sent
        FROM message_actions GROUP BY 1)
SELECT cal.event_date, CAST(coalesce(dau_mes, 0) AS BIGINT) AS dau_mes,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent
FROM cal LEFT JOIN agg USING (event_date)
"""


def _first_seen_sql(table: str, key: str, name: str, first: str, last: str) -> str:
    return f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)),
f AS (SELECT {key}, CAST(timezone('UTC', min(ts)) AS DATE) AS event_date FROM {table} GROUP BY 1),
agg AS (SELECT event_date, count(*) AS n FROM f GROUP BY 1)
SELECT cal.event_date, CAST(coalesce(n, 0) AS BIGINT) AS {name}
FROM cal LEFT JOIN agg USING (event_date)
"""


NEW_USERS_FEED_SQL = _first_seen_sql("feed_actions", "user_id", "new_users_feed", "2026-05-17", "2026-05-24")
NEW_USERS_MESSENGER_SQL = _first_seen_sql("message_actions", "user_id", "new_users_mes", "2026-05-17", "2026-05-24")
NEW_POSTS_SQL = _first_seen_sql("feed_actions", "post_id", "new_posts", "2026-05-17", "2026-05-24")


def _app_metrics_sql(first: str, last: str) -> str:
    return f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)),
fd AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau_feed,
              count(*) FILTER (WHERE {_ACTION} = 'view') AS views,
              count(*) FILTER (WHERE {_ACTION} = 'like') AS likes,
              count(DISTINCT post_id) AS active_posts
       FROM feed_actions GROUP BY 1),
md AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau_mes, count(*) AS messages_sent
       FROM message_actions GROUP BY 1),
nuf AS (SELECT d AS event_date, count(*) AS new_users_feed FROM
        (SELECT CAST(timezone('UTC', min(ts)) AS DATE) AS d FROM feed_actions GROUP BY user_id) GROUP BY 1),
num AS (SELECT d AS event_date, count(*) AS new_users_mes FROM
        (SELECT CAST(timezone('UTC', min(ts)) AS DATE) AS d FROM message_actions GROUP BY user_id) GROUP BY 1),
np AS (SELECT d AS event_date, count(*) AS new_posts FROM
       (SELECT CAST(timezone('UTC', min(ts)) AS DATE) AS d FROM feed_actions GROUP BY post_id) GROUP BY 1)
SELECT cal.event_date,
       CAST(coalesce(dau_feed, 0) AS BIGINT) AS dau_feed, CAST(coalesce(dau_mes, 0) AS BIGINT) AS dau_mes,
       CAST(coalesce(new_users_feed, 0) AS BIGINT) AS new_users_feed,
       CAST(coalesce(new_users_mes, 0) AS BIGINT) AS new_users_mes,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr,
       CAST(coalesce(active_posts, 0) AS BIGINT) AS active_posts,
       CAST(coalesce(new_posts, 0) AS BIGINT) AS new_posts,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent
FROM cal LEFT JOIN fd USING (event_date) LEFT JOIN md USING (event_date) LEFT JOIN nuf USING (event_date)
     LEFT JOIN num USING (event_date) LEFT JOIN np USING (event_date)
"""


APP_DAILY_METRICS_SQL = _app_metrics_sql("2026-03-02", "2026-05-24")
APP_DAILY_REPORT_SQL = _app_metrics_sql("2026-05-17", "2026-05-24")

_METRIC_UNPIVOT = ", ".join(f"('{m}', CAST({m} AS DOUBLE))" for m in APP_METRICS)

REPORT_METRIC_SERIES_SQL = f"""
WITH r AS ({APP_DAILY_REPORT_SQL})
SELECT event_date, kv.metric, kv.value
FROM r, LATERAL (VALUES {_METRIC_UNPIVOT}) kv(metric, value)
"""

PERIOD_CHANGE_SQL = f"""
WITH r AS ({APP_DAILY_METRICS_SQL}),
l AS (SELECT event_date, kv.metric, kv.value FROM r, LATERAL (VALUES {_METRIC_UNPIVOT}) kv(metric, value)),
w AS (SELECT *, lag(value, 1) OVER (PARTITION BY metric ORDER BY event_date) AS p1,
                lag(value, 7) OVER (PARTITION BY metric ORDER BY event_date) AS p7 FROM l)
SELECT event_date, metric, value,
       value / nullif(p1, 0) * 100 - 100 AS change_day,
       value / nullif(p7, 0) * 100 - 100 AS change_week
FROM w
"""

FEED_DAILY_REPORT_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '2026-05-18', DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
fd AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau,
              count(*) FILTER (WHERE {_ACTION} = 'view') AS views,
              count(*) FILTER (WHERE {_ACTION} = 'like') AS likes
       FROM feed_actions WHERE ts >= TIMESTAMPTZ '2026-05-18 00:00:00+00'
                           AND ts < TIMESTAMPTZ '2026-05-25 00:00:00+00' GROUP BY 1),
k AS (SELECT cal.event_date, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(views, 0) AS BIGINT) AS views,
             CAST(coalesce(likes, 0) AS BIGINT) AS likes,
             round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr
      FROM cal LEFT JOIN fd USING (event_date))
SELECT *, CASE WHEN event_date = DATE '2026-05-24' THEN
  'Key feed metrics for ' || strftime(event_date, '%a %d %b') || chr(10) ||
  'DAU: ' || replace(format('{{:,}}', dau), ',', ' ') || chr(10) ||
  'Views: ' || replace(format('{{:,}}', views), ',', ' ') || chr(10) ||
  'Likes: ' || replace(format('{{:,}}', likes), ',', ' ') || chr(10) ||
  'CTR: ' || coalesce(CAST(ctr AS VARCHAR), 'n/a') END AS digest
FROM k
"""

SEGMENT_DAILY_REPORT_SQL = f"""
WITH r AS (SELECT coalesce(os, 'unknown') AS os, {_DAY} AS event_date, user_id, {_ACTION} AS act FROM feed_actions
           WHERE {_DAY} BETWEEN DATE '2026-05-18' AND DATE '2026-05-24'),
a AS (SELECT os, event_date, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE act = 'view') AS views,
             count(*) FILTER (WHERE act = 'like') AS likes FROM r GROUP BY 1, 2),
g AS (SELECT os, CAST(d AS DATE) AS event_date FROM (SELECT DISTINCT os FROM r),
             generate_series(DATE '2026-05-18', DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
k AS (SELECT os, event_date, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
             round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr FROM g LEFT JOIN a USING (os, event_date))
SELECT *, CASE WHEN event_date = DATE '2026-05-24' THEN
  'Key feed metrics for ' || os || ', ' || strftime(event_date, '%a %d %b') || chr(10) || chr(10) ||
  'DAU: ' || replace(format('{{:,}}', dau), ',', ' ') || chr(10) || 'Views: ' || replace(format('{{:,}}', views), ',', ' ') || chr(10) ||
  'Likes: ' || replace(format('{{:,}}', likes), ',', ' ') || chr(10) || 'CTR: ' || coalesce(CAST(ctr AS VARCHAR), 'n/a') END AS digest
FROM k
"""

FEED_DAILY_KPIS_EXACT_SQL = f"""
SELECT event_date, dau, views, likes, ctr FROM ({FEED_DAILY_REPORT_SQL})
"""

_BLOCKS = ", ".join(f"('{kind}', {i}, '{label}', '{metric}')"
                    for kind, spec in (("audience", AUDIENCE_BLOCKS), ("activity", ACTIVITY_BLOCKS))
                    for i, (label, metric) in enumerate(spec))

_FIXED2 = "coalesce(printf('%.2f', round_even({x}, 2)), 'n/a')"

APP_DIGEST_SQL = f"""
WITH r AS ({APP_DAILY_REPORT_SQL}),
l AS (SELECT event_date, kv.metric, kv.value FROM r, LATERAL (VALUES {_METRIC_UNPIVOT}) kv(metric, value)),
c AS (SELECT *, value / nullif(lag(value, 1) OVER w, 0) * 100 - 100 AS c1,
                value / nullif(lag(value, 7) OVER w, 0) * 100 - 100 AS c7
      FROM l WINDOW w AS (PARTITION BY metric ORDER BY event_date)),
last AS (SELECT * FROM c WHERE event_date = (SELECT max(event_date) FROM c)),
layout AS (SELECT * FROM (VALUES {_BLOCKS}) t(kind, pos, label, metric)),
blocks AS (SELECT kind, pos, event_date,
                  label || ': ' ||
                  CASE WHEN last.metric = 'ctr' THEN coalesce(CAST(value AS VARCHAR), 'n/a')
                       ELSE replace(format('{{:,}}', CAST(value AS BIGINT)), ',', ' ') END || chr(10) ||
                  'day ago: ' || {_FIXED2.format(x='c1')} || '%' || chr(10) ||
                  'week ago: ' || {_FIXED2.format(x='c7')} || '%' || chr(10) || chr(10) AS block
           FROM layout JOIN last USING (metric))
SELECT kind, event_date,
       CASE kind WHEN 'audience' THEN 'Audience data for ' ELSE 'Activity data for ' END ||
       strftime(event_date, '%a %d %b') || chr(10) || chr(10) || string_agg(block, '' ORDER BY pos) AS text
FROM blocks GROUP BY kind, event_date
"""
