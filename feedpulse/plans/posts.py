"""A stored table of posts, kept current by merging arrival days, and reports on how long posts live.

The feed log reaches the table by the day on which rows arrived. Each arrival day is reduced to one row per post and
stored as a partition of its own, so merging a day again replaces what it brought before, and a daily run reads and writes that
day only. Reading adds up the days. Once many have gathered they are folded into one base, so reading stays as large
as the posts, not as the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, on_days, ts_on_days, utc_day
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import write_partitions, write_table
from feedpulse.sources.tables import Logs, finished_dates

POST_SCHEMA = "post_id bigint, first_day date, last_day date, views bigint, likes bigint"
POST_COLUMNS = ["post_id", "first_day", "last_day", "views", "likes"]
FOLD_DAYS = 92


def reduce_posts(feed: DataFrame, *keys: F.Column) -> DataFrame:
    """Per post: days of its first and last row of any action, views and likes."""
    return feed.groupBy("post_id", *keys).agg(
        utc_day(F.min("ts")).alias("first_day"), utc_day(F.max("ts")).alias("last_day"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))


def add_posts(parts: DataFrame) -> DataFrame:
    """One row per post from any number of partial ones."""
    return parts.groupBy("post_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                                        F.sum("views").alias("views"), F.sum("likes").alias("likes"))


def merge_posts(feed: DataFrame, root: str, last_arrival: dt.date | None = None, days_per_job: int = 92,
                fold_days: int = FOLD_DAYS) -> dt.date | None:
    """Merge arrival days up to ``last_arrival`` (by default all) into the table at ``root``; returns the last merged day.

    Work resumes at the last merged day, which may have been incomplete. A stopped job leaves its days unmarked, so the next run
    replaces them. Rows without an arrival time are not merged.
    """
    spark = feed.sparkSession
    merged = max(finished_dates(spark, f"{root}/merged"), default=None)
    new = feed if merged is None else feed.where(ts_on_days(merged, None, "received_at"))
    if last_arrival is None or merged is None:
        first, latest = new.agg(utc_day(F.min("received_at")), utc_day(F.max("received_at"))).first()
        if first is None:
            return merged
        last_arrival, start = last_arrival or latest, merged or first
    else:
        start = merged
    while start <= last_arrival:
        end = min(last_arrival, start + dt.timedelta(days=days_per_job - 1))
        arrived = feed.where(ts_on_days(start, end, "received_at"))
        reduced = reduce_posts(arrived, utc_day("received_at").alias("arrival_day"))
        # Gathered by day, so that a day has few files; a day too large for one task is split.
        write_partitions(reduced.hint("rebalance", "arrival_day"), f"{root}/days", ["arrival_day"])
        write_table(spark.range(1), f"{root}/merged/through={end}")
        merged, start = end, end + dt.timedelta(days=1)
    base = max(finished_dates(spark, f"{root}/base"), default=None)
    oldest = base or min(finished_dates(spark, f"{root}/merged"))
    if (merged - oldest).days > fold_days:
        settled = merged - dt.timedelta(days=1)
        write_table(stored_posts(spark, root, settled), f"{root}/base/through={settled}")
    return merged


def stored_posts(spark: SparkSession, root: str, last_arrival: dt.date) -> DataFrame:
    """The table as it was after ``last_arrival`` had been merged: the latest base before it and the days since."""
    base = max((day for day in finished_dates(spark, f"{root}/base") if day <= last_arrival), default=None)
    days = spark.read.schema(POST_SCHEMA + ", arrival_day date").parquet(f"{root}/days").where(F.col("arrival_day") <= F.lit(last_arrival))
    if base is None:
        return add_posts(days)
    folded = spark.read.schema(POST_SCHEMA).parquet(f"{root}/base/through={base}")
    return add_posts(days.where(F.col("arrival_day") > F.lit(base)).select(*POST_COLUMNS).unionByName(folded))


def posts_root(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, "posts", source_tag(data_dir))


def current_posts(spark: SparkSession, data_dir: str, last_arrival: dt.date | None = None) -> DataFrame:
    """The stored table of posts, with all rows that have arrived up to ``last_arrival`` merged."""
    root = posts_root(spark, data_dir)
    merged = merge_posts(Logs(spark, data_dir).feed, root, last_arrival)
    return spark.createDataFrame([], POST_SCHEMA) if merged is None else stored_posts(spark, root, last_arrival or merged)


def post_lifetimes(feed: DataFrame, day_marks: DataFrame) -> DataFrame:
    """Per day and age of posts in days: active posts, views and likes, and whether the day lies in a campaign.

    Rows are reduced to one per post and day before posts meet their first day, so a viral post is as small as any.
    """
    daily = feed.groupBy("post_id", utc_day("ts").alias("event_date")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    born = F.min("event_date").over(Window.partitionBy("post_id"))
    ages = daily.withColumn("age_days", F.date_diff("event_date", born)).groupBy("event_date", "age_days").agg(
        F.count(F.lit(1)).alias("active_posts"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    campaign = day_marks.where("kind = 'campaign' AND first_day <= last_day").select(
        F.explode(F.sequence("first_day", "last_day")).alias("event_date")).distinct()
    return ages.join(campaign.withColumn("marked", F.lit(True)), "event_date", "left").select(
        "event_date", "age_days", "active_posts", "views", "likes", F.coalesce("marked", F.lit(False)).alias("in_campaign"))


def campaign_prize_posts(feed: DataFrame, posts: DataFrame, day_marks: DataFrame, places: int = 3) -> DataFrame:
    """Per campaign: the posts first seen during it that gathered the most likes by its end; equal likes share a place.

    ``posts`` is the stored table, so only the days of campaigns are read from the feed.
    """
    campaigns = day_marks.where("kind = 'campaign' AND first_day <= last_day")
    first, last = campaigns.agg(F.min("first_day"), F.max("last_day")).first()
    days = campaigns.select("mark_id", F.col("first_day").alias("opened"), F.explode(F.sequence("first_day", "last_day")).alias("event_date"))
    daily = on_days(feed, first, last).where(is_like()).groupBy("post_id", utc_day("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("likes"))
    liked = daily.join(days, "event_date").groupBy("mark_id", "opened", "post_id").agg(F.sum("likes").alias("likes"))
    new = liked.join(posts.select("post_id", "first_day"), "post_id").where("first_day >= opened")
    place = F.rank().over(Window.partitionBy("mark_id").orderBy(F.desc("likes")))
    return new.withColumn("place", place).where(F.col("place") <= places).select("mark_id", "post_id", "place", "likes")


# ----------------------------------------------------------------------- jobs

def run_post_activity_merge(spark: SparkSession, data_dir: str, last_arrival_day: dt.date | str | None = None) -> DataFrame:
    """Bring the stored table of posts up to an arrival day."""
    return current_posts(spark, data_dir, last_arrival_day and as_date(last_arrival_day)).select(*POST_COLUMNS)


def run_post_lifetime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return post_lifetimes(logs.feed, logs.day_marks)


def run_campaign_prize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return campaign_prize_posts(logs.feed, current_posts(spark, data_dir), logs.day_marks)


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"

POST_ACTIVITY_MERGE_SQL = f"""
SELECT post_id, min({_DAY}) AS first_day, max({_DAY}) AS last_day,
       count(*) FILTER (WHERE {_ACTION} = 'view') AS views, count(*) FILTER (WHERE {_ACTION} = 'like') AS likes
FROM feed_actions GROUP BY post_id
"""

POST_LIFETIME_REPORT_SQL = f"""
WITH born AS (SELECT post_id, min({_DAY}) AS first_day FROM feed_actions GROUP BY 1)
SELECT {_DAY} AS event_date, CAST({_DAY} - first_day AS INT) AS age_days, count(DISTINCT post_id) AS active_posts,
       count(*) FILTER (WHERE {_ACTION} = 'view') AS views, count(*) FILTER (WHERE {_ACTION} = 'like') AS likes,
       EXISTS (SELECT 1 FROM day_marks m WHERE m.kind = 'campaign' AND {_DAY} BETWEEN m.first_day AND m.last_day) AS in_campaign
FROM feed_actions JOIN born USING (post_id) GROUP BY ALL
"""

CAMPAIGN_PRIZE_POSTS_SQL = f"""
WITH born AS (SELECT post_id, min({_DAY}) AS first_day FROM feed_actions GROUP BY 1),
n AS (SELECT m.mark_id, f.post_id, count(*) AS likes
      FROM feed_actions f JOIN born USING (post_id) JOIN day_marks m
           ON m.kind = 'campaign' AND {_DAY} BETWEEN m.first_day AND m.last_day AND born.first_day BETWEEN m.first_day AND m.last_day
      WHERE {_ACTION} = 'like' GROUP BY 1, 2)
SELECT mark_id, post_id, CAST(rank() OVER (PARTITION BY mark_id ORDER BY likes DESC) AS INT) AS place, likes FROM n QUALIFY place <= 3
"""
