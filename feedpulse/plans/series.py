"""Daily metric series: the inputs of impact analysis and forecasting.

Series are reduced from the event logs by one aggregate per day and laid
on complete calendars. Calendars that depend on the data (first day of the
log, end of a series, a marked period) are built lazily from one-row
aggregates with ``explode(sequence(...))`` instead of collecting bounds to
the driver. Windows over days are partitioned by metric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, on_days, ratio, utc_day
from feedpulse.operators.calendar import day_calendar
from feedpulse.sources.tables import Logs

SPAN_FIRST = dt.date(2026, 3, 2)
SERIES_UNTIL = dt.date(2026, 5, 24)
TRAIN_UNTIL = dt.date(2026, 5, 10)
FLAG_LAST = dt.date(2026, 6, 23)

FEED_SERIES = ["dau", "views", "likes", "ctr", "active_posts", "new_posts"]
REPAIRED = ["dau", "views", "likes", "active_posts"]


def day_flags(marks: DataFrame, kind: str) -> DataFrame:
    """Distinct days covered by any mark of ``kind`` (inclusive ranges)."""
    return (marks.where(F.col("kind") == kind)
            .select(F.explode(F.sequence("first_day", "last_day")).alias("event_date")).distinct())


def with_flag(days: DataFrame, marks: DataFrame, kind: str, name: str = "anomaly") -> DataFrame:
    flags = day_flags(marks, kind).withColumn("_hit", F.lit(1))
    return (days.join(F.broadcast(flags), "event_date", "left")
            .withColumn(name, F.coalesce("_hit", F.lit(0)).cast("int")).drop("_hit"))


def daily_feed_series(feed: DataFrame, until: dt.date) -> DataFrame:
    """Exact daily dau, views, likes, unrounded ctr, active and new posts from the log's first day to ``until``."""
    rows = on_days(feed, None, until)
    daily = rows.groupBy(utc_day("ts").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"), F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"), F.count_distinct("post_id").alias("active_posts"))
    new = (rows.groupBy("post_id").agg(F.min("ts").alias("_first"))
           .groupBy(utc_day("_first").alias("event_date")).agg(F.count(F.lit(1)).alias("new_posts")))
    calendar = rows.agg(F.min(utc_day("ts")).alias("_lo")).select(
        F.explode(F.sequence("_lo", F.lit(until))).alias("event_date"))
    out = calendar.join(daily, "event_date", "left").join(new, "event_date", "left")
    out = out.fillna(0, subset=["dau", "views", "likes", "active_posts", "new_posts"])
    return out.select("event_date", "dau", "views", "likes", ratio("likes", "views").alias("ctr"),
                      "active_posts", "new_posts")


def total_activity_series(feed: DataFrame, messages: DataFrame, marks: DataFrame, first_day: dt.date,
                          until: dt.date) -> DataFrame:
    """Daily dau, feed activity, messages and their total, with the 0/1 model flag."""
    f = (on_days(feed, first_day, until).groupBy(utc_day("ts").alias("event_date"))
         .agg(F.count_distinct("user_id").alias("dau"), F.count("action").alias("activity")))
    m = (on_days(messages, first_day, until).groupBy(utc_day("ts").alias("event_date"))
         .agg(F.count("recipient_id").alias("mes_activity")))
    cal = day_calendar(feed.sparkSession, first_day, until)
    out = cal.join(f, "event_date", "left").join(m, "event_date", "left").fillna(
        0, subset=["dau", "activity", "mes_activity"])
    out = out.withColumn("total_activity", F.col("activity") + F.col("mes_activity"))
    return with_flag(out, marks, "flag").select("event_date", "dau", "activity", "mes_activity", "total_activity",
                                                "anomaly")


def period_flag(marks: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """0/1 indicator per mark and day of [first_day, last_day]."""
    days = marks.select("mark_id", "kind", "first_day", "last_day",
                        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("event_date"))
    return days.select("mark_id", "event_date", "kind",
                       F.col("event_date").between(F.col("first_day"), F.col("last_day")).cast("int").alias("flag"))


def to_long(wide: DataFrame, metrics: list[str]) -> DataFrame:
    cast = wide.select("event_date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot("event_date", metrics, "metric", "value")


def standardize(long: DataFrame, train: F.Column) -> DataFrame:
    """Z-scores per metric with mean and sample std over the rows where ``train`` holds."""
    stats = (long.where(train).groupBy("metric")
             .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")))
    out = long.join(F.broadcast(stats), "metric", "left")
    return out.withColumn("z", F.try_divide(F.col("value") - F.col("mean"), F.nullif(F.col("std"), F.lit(0.0))))


def destandardize(z: F.Column, mean: F.Column, std: F.Column) -> F.Column:
    return z * std + mean


def repair_days(long: DataFrame, bad: DataFrame, keys: list[str] | None = None, one_side: bool = False) -> DataFrame:
    """Replaces values on bad days by the mean of the nearest good days before and after, per series.

    ``bad`` lists the bad ``event_date`` values. With ``one_side`` a single good neighbour, at the edge of the series, is enough;
    otherwise the value is then NULL.
    """
    flagged = (long.join(F.broadcast(bad.withColumn("_bad", F.lit(True))), "event_date", "left")
               .withColumn("repaired", F.coalesce("_bad", F.lit(False))).drop("_bad"))
    good = F.when(~F.col("repaired"), F.col("value"))
    order = Window.partitionBy(*(keys or ["metric"])).orderBy("event_date")
    before = F.last(good, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(good, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    mean = (F.coalesce(before, after) + F.coalesce(after, before)) / 2 if one_side else (before + after) / 2
    return flagged.withColumn("value", F.when(F.col("repaired"), mean).otherwise(F.col("value")))


def repair_points(series: DataFrame, marks: DataFrame, metrics: list[str] = REPAIRED, one_side: bool = False) -> DataFrame:
    """Daily series with marked bad days repaired, wide, as doubles, with a ``repaired`` flag."""
    fixed = repair_days(to_long(series, metrics), day_flags(marks, "bad_day"), one_side=one_side)
    wide = fixed.groupBy("event_date").pivot("metric", metrics).agg(F.first("value"))
    flags = fixed.groupBy("event_date").agg(F.max("repaired").alias("repaired"))
    return wide.join(flags, "event_date").select("event_date", *metrics, "repaired")


def future_frame(series: DataFrame, marks: DataFrame, periods: int = 30) -> DataFrame:
    """The ``periods`` days after the series' last day, with the day offset and the model flag."""
    last = series.agg(F.max("event_date").alias("_last"))
    days = last.select(F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"), "_last").select(
        F.date_add("_last", F.col("step")).alias("event_date"), F.col("step").cast("int").alias("step"))
    return with_flag(days, marks, "flag").select("event_date", "step", "anomaly")


def campaign(marks: DataFrame) -> DataFrame:
    """One row (first_day, last_day) of the campaign period (the latest one if several)."""
    c = marks.where(F.col("kind") == "campaign")
    return c.agg(F.max_by(F.struct("first_day", "last_day"), "first_day").alias("c")).select(
        F.col("c.first_day").alias("campaign_first"), F.col("c.last_day").alias("campaign_last"))


def impact_input_series(feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Six daily feed metrics up to the campaign's end, bad days repaired, labelled pre or post.

    The series ends with the campaign, so nothing later enters a repair either. Without a campaign it is empty.
    """
    last_day = campaign(marks).first()["campaign_last"]
    series = daily_feed_series(feed, last_day or dt.date.min)
    fixed = repair_points(series, marks, one_side=True)
    wide = (series.select("event_date", "new_posts").join(fixed, "event_date")
            .withColumn("ctr", ratio("likes", "views")))
    camp = campaign(marks)
    # attach the one-row campaign period to every day, then keep the days up to its end
    labelled = (wide.withColumn("_one", F.lit(1)).join(F.broadcast(camp.withColumn("_one", F.lit(1))), "_one")
                .where(F.col("event_date") <= F.col("campaign_last"))
                .withColumn("period", F.when(F.col("event_date") < F.col("campaign_first"), "pre").otherwise("post")))
    long = labelled.select("event_date", "period", *[F.col(m).cast("double").alias(m) for m in FEED_SERIES])
    return long.unpivot(["event_date", "period"], FEED_SERIES, "metric", "value").select(
        "metric", "event_date", "value", "period")


# ----------------------------------------------------------------------- jobs

def run_daily_feed_series(spark: SparkSession, data_dir: str, until=SERIES_UNTIL) -> DataFrame:
    return daily_feed_series(Logs(spark, data_dir).feed, as_date(until))


def run_total_activity_series(spark: SparkSession, data_dir: str, until=SERIES_UNTIL) -> DataFrame:
    logs = Logs(spark, data_dir)
    return total_activity_series(logs.feed, logs.messages, logs.day_marks, SPAN_FIRST, as_date(until))


def run_period_flag(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST, last_day=FLAG_LAST) -> DataFrame:
    return period_flag(Logs(spark, data_dir).day_marks, as_date(first_day), as_date(last_day))


def run_standardize_series(spark: SparkSession, data_dir: str, train_until=TRAIN_UNTIL,
                           until=SERIES_UNTIL) -> DataFrame:
    logs = Logs(spark, data_dir)
    series = total_activity_series(logs.feed, logs.messages, logs.day_marks, SPAN_FIRST, as_date(until))
    z = standardize(to_long(series, ["dau", "total_activity"]), F.col("event_date") <= F.lit(as_date(train_until)))
    return z.select("event_date", "metric", "value", "mean", "std", "z")


def run_repair_points(spark: SparkSession, data_dir: str, until=SERIES_UNTIL) -> DataFrame:
    logs = Logs(spark, data_dir)
    return repair_points(daily_feed_series(logs.feed, as_date(until)), logs.day_marks)


def run_future_frame(spark: SparkSession, data_dir: str, until=SERIES_UNTIL, periods: int = 30) -> DataFrame:
    logs = Logs(spark, data_dir)
    series = total_activity_series(logs.feed, logs.messages, logs.day_marks, SPAN_FIRST, as_date(until))
    return future_frame(series, logs.day_marks, periods)


def run_impact_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return impact_input_series(logs.feed, logs.day_marks)


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables, with the default parameters.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"

DAILY_FEED_SERIES_SQL = f"""
WITH f AS (SELECT * FROM feed_actions WHERE {_DAY} <= DATE '2026-05-24'),
cal AS (SELECT CAST(d AS DATE) AS event_date FROM generate_series(
          (SELECT min({_DAY}) FROM f), DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
agg AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau,
               count(*) FILTER (WHERE {_ACTION} = 'view') AS views, count(*) FILTER (WHERE {_ACTION} = 'like') AS likes,
               count(DISTINCT post_id) AS active_posts FROM f GROUP BY 1),
np AS (SELECT d AS event_date, count(*) AS new_posts
       FROM (SELECT CAST(timezone('UTC', min(ts)) AS DATE) AS d FROM f GROUP BY post_id) GROUP BY 1)
SELECT cal.event_date, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       CAST(coalesce(active_posts, 0) AS BIGINT) AS active_posts, CAST(coalesce(new_posts, 0) AS BIGINT) AS new_posts
FROM cal LEFT JOIN agg USING (event_date) LEFT JOIN np USING (event_date)
"""

TOTAL_ACTIVITY_SERIES_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS event_date
             FROM generate_series(DATE '2026-03-02', DATE '2026-05-24', INTERVAL 1 DAY) t(d)),
f AS (SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS dau, count(action) AS activity
      FROM feed_actions GROUP BY 1),
m AS (SELECT {_DAY} AS event_date, count(recipient_id) AS mes_activity FROM message_actions GROUP BY 1),
s AS (SELECT cal.event_date, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(activity, 0) AS BIGINT) AS activity,
             CAST(coalesce(mes_activity, 0) AS BIGINT) AS mes_activity
      FROM cal LEFT JOIN f USING (event_date) LEFT JOIN m USING (event_date))
SELECT event_date, dau, activity, mes_activity, activity + mes_activity AS total_activity,
       CAST(EXISTS (SELECT 1 FROM day_marks d WHERE d.kind = 'flag'
                    AND s.event_date BETWEEN d.first_day AND d.last_day) AS INT) AS anomaly
FROM s
"""

PERIOD_FLAG_SQL = """
SELECT mark_id, CAST(d AS DATE) AS event_date, kind,
       CAST(CAST(d AS DATE) BETWEEN first_day AND last_day AS INT) AS flag
FROM day_marks, generate_series(DATE '2026-03-02', DATE '2026-06-23', INTERVAL 1 DAY) t(d)
"""

STANDARDIZE_SERIES_SQL = f"""
WITH s AS ({TOTAL_ACTIVITY_SERIES_SQL}),
l AS (SELECT event_date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM s
      UNION ALL SELECT event_date, 'total_activity', CAST(total_activity AS DOUBLE) FROM s),
st AS (SELECT metric, avg(value) AS mean, stddev_samp(value) AS std FROM l
       WHERE event_date <= DATE '2026-05-10' GROUP BY 1)
SELECT event_date, metric, value, mean, std, (value - mean) / nullif(std, 0) AS z FROM l JOIN st USING (metric)
"""

_REPAIR_CORE = f"""
s AS ({DAILY_FEED_SERIES_SQL}),
bad AS (SELECT DISTINCT CAST(d AS DATE) AS event_date FROM day_marks,
        generate_series(first_day, last_day, INTERVAL 1 DAY) t(d) WHERE kind = 'bad_day'),
l AS (SELECT s.event_date, kv.metric, kv.value, bad.event_date IS NOT NULL AS repaired
      FROM s LEFT JOIN bad USING (event_date),
      LATERAL (VALUES ('dau', CAST(dau AS DOUBLE)), ('views', CAST(views AS DOUBLE)),
                      ('likes', CAST(likes AS DOUBLE)), ('active_posts', CAST(active_posts AS DOUBLE))) kv(metric, value)),
g AS (SELECT *, CASE WHEN NOT repaired THEN value END AS good FROM l),
n AS (SELECT *, last_value(good IGNORE NULLS) OVER (PARTITION BY metric ORDER BY event_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
                first_value(good IGNORE NULLS) OVER (PARTITION BY metric ORDER BY event_date
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after FROM g),
r AS (SELECT event_date, metric, repaired, CASE WHEN repaired THEN (before + after) / 2 ELSE value END AS value FROM n),
w AS (SELECT event_date, max(value) FILTER (WHERE metric = 'dau') AS dau,
             max(value) FILTER (WHERE metric = 'views') AS views, max(value) FILTER (WHERE metric = 'likes') AS likes,
             max(value) FILTER (WHERE metric = 'active_posts') AS active_posts, bool_or(repaired) AS repaired
      FROM r GROUP BY 1)
"""

REPAIR_POINTS_SQL = f"""
WITH {_REPAIR_CORE}
SELECT event_date, dau, views, likes, active_posts, repaired FROM w
"""

FUTURE_FRAME_SQL = """
SELECT CAST(DATE '2026-05-24' + CAST(k AS INT) AS DATE) AS event_date, CAST(k AS INT) AS step,
       CAST(EXISTS (SELECT 1 FROM day_marks d WHERE d.kind = 'flag'
                    AND DATE '2026-05-24' + CAST(k AS INT) BETWEEN d.first_day AND d.last_day) AS INT) AS anomaly
FROM range(1, 31) t(k)
"""

_TO_CAMPAIGN_END = _REPAIR_CORE.replace(
    "DATE '2026-05-24'", "(SELECT max(last_day) FROM day_marks WHERE kind = 'campaign')").replace(
    "(before + after)", "(coalesce(before, after) + coalesce(after, before))")

IMPACT_INPUT_SERIES_SQL = f"""
WITH {_TO_CAMPAIGN_END},
c AS (SELECT first_day AS cf, last_day AS cl FROM day_marks WHERE kind = 'campaign'),
x AS (SELECT w.event_date, w.dau, w.views, w.likes, w.likes / nullif(w.views, 0) AS ctr, w.active_posts,
             CAST(s.new_posts AS DOUBLE) AS new_posts,
             CASE WHEN w.event_date < c.cf THEN 'pre' ELSE 'post' END AS period
      FROM w JOIN s USING (event_date), c WHERE w.event_date <= c.cl)
SELECT kv.metric, event_date, kv.value, period FROM x,
  LATERAL (VALUES ('dau', dau), ('views', views), ('likes', likes), ('ctr', ctr), ('active_posts', active_posts),
                  ('new_posts', new_posts)) kv(metric, value)
"""
