"""Per-user and per-post reductions: first sightings and latest attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import on_days, utc_day
from feedpulse.operators.calendar import day_calendar, fill_calendar

ATTRIBUTES = ("gender", "age", "os")


def first_seen_counts(events: DataFrame, key: str, first_day: dt.date, last_day: dt.date,
                      name: str) -> DataFrame:
    """Per day in [first_day, last_day]: number of ``key`` values first seen that day.

    The first sighting is taken over all history, so the lower bound is applied
    only after the minimum; the upper bound can be pushed to the scan because
    rows after it cannot move an earlier first sighting.
    """
    first = (on_days(events, None, last_day)
             .groupBy(key).agg(F.min("ts").alias("first_ts"))
             .select(utc_day("first_ts").alias("event_date"))
             .where(F.col("event_date") >= F.lit(first_day))
             .groupBy("event_date").agg(F.count(F.lit(1)).alias(name)))
    cal = day_calendar(events.sparkSession, first_day, last_day)
    return fill_calendar(cal, first, "event_date", [name])


def first_day_counts(stored: DataFrame, column: str, first_day: dt.date, last_day: dt.date, name: str) -> DataFrame:
    """As ``first_seen_counts``, from a stored table whose ``column`` holds the first day of each key.

    The table may include later rows than ``last_day``: these can't move an earlier first sighting.
    """
    first = (stored.where(F.col(column).between(F.lit(first_day), F.lit(last_day)))
             .groupBy(F.col(column).alias("event_date")).agg(F.count(F.lit(1)).alias(name)))
    return fill_calendar(day_calendar(stored.sparkSession, first_day, last_day), first, "event_date", [name])


def latest_value(col: str) -> Column:
    """Value of ``col`` on the latest row where it is not NULL; equal ts keep the larger value."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("ts"), F.col(col))))[col]


def actor_rows(feed: DataFrame, messages: DataFrame, first_day: dt.date | None = None,
               last_day: dt.date | None = None) -> DataFrame:
    """Rows of both logs in the day range as (user_id, ts, gender, age, os, log); recipients are not actors."""
    cols = ["user_id", "ts", *ATTRIBUTES]
    return (on_days(feed, first_day, last_day).select(*cols, F.lit("feed").alias("log"))
            .unionByName(on_days(messages, first_day, last_day).select(*cols, F.lit("message").alias("log"))))


def latest_attributes(feed: DataFrame, messages: DataFrame, until_day: dt.date) -> DataFrame:
    """One row per actor seen up to the end of ``until_day``: latest non-NULL attributes and first day.

    One partial-plus-final aggregate per user; a hot user is reduced map-side
    before the shuffle.
    """
    rows = actor_rows(feed, messages, None, until_day)
    return (rows.groupBy("user_id")
            .agg(*[latest_value(a).alias(a) for a in ATTRIBUTES],
                 utc_day(F.min("ts")).alias("first_seen")))
