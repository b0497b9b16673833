"""The audience over time: retention of new users, weekly balance, and whose activity a campaign raised."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, on_days, utc_day
from feedpulse.sources.tables import Logs

SPAN_LAST = dt.date(2026, 5, 24)
FIRST_WEEK, LAST_WEEK = dt.date(2026, 3, 2), dt.date(2026, 5, 18)


def active_days(feed: DataFrame, messages: DataFrame, until: dt.date) -> DataFrame:
    """One row per user who acted in either log: the days on which they did, and the source of their earliest row that names one.

    A user's days are a set no longer than the calendar, gathered before the shuffle, so a busy account weighs as much as any.
    """
    rows = on_days(feed, None, until).select("user_id", "ts", "source").unionByName(
        on_days(messages, None, until).select("user_id", "ts", "source"))
    named = F.min(F.when(F.col("source").isNotNull(), F.struct("ts", "source")))["source"]
    return rows.groupBy("user_id").agg(F.collect_set(utc_day("ts")).alias("days"), F.coalesce(named, F.lit("unknown")).alias("source"))


def retention_cohorts(users: DataFrame, until: dt.date) -> DataFrame:
    """Per first day, source and number of days since: users of the cohort, those active that day, and their share.

    Every day up to ``until`` has a row, also without anyone active.
    """
    cohort = ["cohort_day", "source"]
    each = users.select(F.array_min("days").alias("cohort_day"), "source", F.explode("days").alias("day"))
    active = each.groupBy(*cohort, F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where("day_number = 0").select(*cohort, F.col("active").alias("users"))
    grid = sizes.withColumn("day_number", F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(until), "cohort_day"))))
    filled = grid.join(active, [*cohort, "day_number"], "left").fillna(0, subset=["active"])
    return filled.select(*cohort, "day_number", "users", "active", (F.col("active") / F.col("users")).alias("retention"))


def weekly_audience_flow(feed: DataFrame, messages: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Per service and week from Monday: active users, of whom new, kept from the week before or returned, and those who left.

    Reduced to one set of weeks per user and service, which is no longer than the calendar. Receiving a message is no activity.
    """
    until = last_week + dt.timedelta(days=6)

    def weeks_of(log: DataFrame, service: str) -> DataFrame:
        return on_days(log, None, until).select("user_id", F.lit(service).alias("log"), F.to_date(F.date_trunc("week", "ts")).alias("week"))

    users = weeks_of(feed, "feed").unionByName(weeks_of(messages, "messenger")).groupBy("user_id").agg(
        *[F.collect_set(F.when(F.col("log") == log, F.col("week"))).alias(log) for log in ("feed", "messenger")])
    services = {"feed": F.col("feed"), "messenger": F.col("messenger"), "app": F.array_union("feed", "messenger")}
    sets = users.select(F.inline(F.array(*[F.struct(F.lit(name).alias("service"), weeks.alias("weeks")) for name, weeks in services.items()])))
    after = F.transform("weeks", lambda week: F.date_add(week, 7))
    each = sets.select("service", "weeks", F.explode(F.array_union("weeks", after)).alias("week_start"))
    now, before = F.array_contains("weeks", F.col("week_start")), F.array_contains("weeks", F.date_sub("week_start", 7))
    new = F.col("week_start") == F.array_min("weeks")
    flows = {"active": now, "new_users": new, "kept": now & before, "returned": now & ~before & ~new, "left_users": ~now & before}
    counts = each.groupBy("service", "week_start").agg(*[F.count_if(flag).alias(name) for name, flag in flows.items()])
    calendar = feed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, services))).alias("service")).withColumn(
        "week_start", F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))))
    return calendar.join(counts, ["service", "week_start"], "left").fillna(0, subset=list(flows)).select("service", "week_start", *flows)


def campaign_audience_report(feed: DataFrame, day_marks: DataFrame) -> DataFrame:
    """Per campaign, week from its first day and audience: all members, those active, their views and likes.

    A user is 'new' if first seen during the campaign, 'later' if after it, else of the audience named by the number of days
    on which they were active in the week before. Rows are reduced to one per user and day first.
    """
    first, last = feed.agg(utc_day(F.min("ts")), utc_day(F.max("ts"))).first()
    days = day_marks.where("kind = 'campaign'").select(
        "mark_id", "first_day", "last_day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("event_date"))
    days = days.withColumn("week", F.floor(F.date_diff("event_date", "first_day") / 7).cast("int"))
    daily = feed.groupBy("user_id", utc_day("ts").alias("event_date")).agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    user = Window.partitionBy("mark_id", "user_id")
    born, days_before = F.min("event_date").over(user), F.count_if(F.col("week") == -1).over(user)
    audience = F.when(born > F.col("last_day"), "later").when(born >= F.col("first_day"), "new").otherwise(days_before.cast("string"))
    placed = daily.join(days, "event_date").select("mark_id", "user_id", "week", "views", "likes", audience.alias("audience"), (born == F.col("event_date")).alias("is_first"))
    weekly = placed.groupBy("mark_id", "user_id", "week", "audience").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.count_if("is_first").alias("joined"))
    counts = weekly.groupBy("mark_id", "week", "audience").agg(
        F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("joined").alias("joined"))
    members = F.sum("joined").over(Window.partitionBy("mark_id", "audience"))
    return counts.select("mark_id", "week", "audience", members.alias("members"), "users", "views", "likes")


def run_user_retention_cohorts(spark: SparkSession, data_dir: str, until: dt.date | str = SPAN_LAST) -> DataFrame:
    logs, until = Logs(spark, data_dir), as_date(until)
    return retention_cohorts(active_days(logs.feed, logs.messages, until), until)


def run_weekly_audience_flow(spark: SparkSession, data_dir: str, first_week: dt.date | str = FIRST_WEEK, last_week: dt.date | str = LAST_WEEK) -> DataFrame:
    logs = Logs(spark, data_dir)
    return weekly_audience_flow(logs.feed, logs.messages, as_date(first_week), as_date(last_week))


def run_campaign_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs(spark, data_dir)
    return campaign_audience_report(logs.feed, logs.day_marks)


# DuckDB SQL over views named like the tables.
USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT user_id, ts, source, CAST(timezone('UTC', ts) AS DATE) AS day FROM feed_actions
           UNION ALL SELECT user_id, ts, source, CAST(timezone('UTC', ts) AS DATE) FROM message_actions),
r AS (SELECT * FROM a WHERE day <= DATE '2026-05-24'),
u AS (SELECT user_id, min(day) AS cohort_day,
             coalesce(struct_extract(min(struct_pack(t := ts, s := source)) FILTER (WHERE source IS NOT NULL), 's'), 'unknown') AS source
      FROM r GROUP BY 1),
c AS (SELECT cohort_day, source, count(*) AS users FROM u GROUP BY 1, 2),
d AS (SELECT cohort_day, u.source, CAST(day - cohort_day AS INT) AS day_number, count(DISTINCT user_id) AS active
      FROM r JOIN u USING (user_id) GROUP BY 1, 2, 3),
g AS (SELECT c.*, CAST(unnest(range(0, DATE '2026-05-24' - cohort_day + 1)) AS INT) AS day_number FROM c)
SELECT cohort_day, source, day_number, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS retention
FROM g LEFT JOIN d USING (cohort_day, source, day_number)
"""

_WEEK = "CAST(date_trunc('week', timezone('UTC', ts)) AS DATE)"

WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH a AS (SELECT user_id, 'feed' AS service, {_WEEK} AS w FROM feed_actions UNION SELECT user_id, 'messenger', {_WEEK} FROM message_actions),
s AS (SELECT * FROM a UNION SELECT user_id, 'app', w FROM a),
f AS (SELECT service, w, lag(w) OVER u AS before, lead(w) OVER u AS after FROM s WINDOW u AS (PARTITION BY service, user_id ORDER BY w)),
n AS (SELECT service, w AS week_start, count(*) AS active, count(*) FILTER (WHERE before IS NULL) AS new_users,
             count(*) FILTER (WHERE before = w - 7) AS kept, count(*) FILTER (WHERE before < w - 7) AS returned FROM f GROUP BY 1, 2),
l AS (SELECT service, w + 7 AS week_start, count(*) AS left_users FROM f WHERE after IS NULL OR after > w + 7 GROUP BY 1, 2),
g AS (SELECT service, CAST(d AS DATE) AS week_start FROM (VALUES ('feed'), ('messenger'), ('app')) v(service),
             generate_series(DATE '2026-03-02', DATE '2026-05-18', INTERVAL 7 DAY) t(d))
SELECT service, week_start, coalesce(active, 0) AS active, coalesce(new_users, 0) AS new_users, coalesce(kept, 0) AS kept,
       coalesce(returned, 0) AS returned, coalesce(left_users, 0) AS left_users
FROM g LEFT JOIN n USING (service, week_start) LEFT JOIN l USING (service, week_start)
"""

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"

CAMPAIGN_AUDIENCE_REPORT_SQL = f"""
WITH d AS (SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, {_ACTION} AS act FROM feed_actions),
u AS (SELECT mark_id, first_day, user_id, CASE WHEN min(day) > last_day THEN 'later' WHEN min(day) >= first_day THEN 'new'
             ELSE CAST(count(DISTINCT day) FILTER (WHERE day BETWEEN first_day - 7 AND first_day - 1) AS VARCHAR) END AS audience
      FROM d, day_marks WHERE kind = 'campaign' GROUP BY mark_id, first_day, last_day, user_id),
m AS (SELECT mark_id, audience, count(*) AS members FROM u GROUP BY 1, 2)
SELECT mark_id, CAST(floor((day - first_day) / 7) AS INT) AS week, audience, any_value(members) AS members, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE act = 'view') AS views, count(*) FILTER (WHERE act = 'like') AS likes
FROM d JOIN u USING (user_id) JOIN m USING (mark_id, audience) GROUP BY mark_id, week, audience
"""
