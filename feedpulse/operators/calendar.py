"""Complete calendars of days and time buckets, and filling them from aggregates.

The calendars are sized by a time span, never by the data, so joining an
aggregate onto one is cheap and keeps days or buckets without events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_calendar(spark: SparkSession, first_day: dt.date, last_day: dt.date, name: str = "event_date") -> DataFrame:
    """One row per day in [first_day, last_day]."""
    n = (last_day - first_day).days + 1
    return spark.range(max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(name))


def bucket_calendar(spark: SparkSession, start: dt.datetime, end: dt.datetime, seconds: int,
                    name: str = "bucket") -> DataFrame:
    """One row per bucket start in [start, end), ``seconds`` apart."""
    n = int((end - start).total_seconds() // seconds)
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    return spark.range(max(n, 0), numPartitions=1).select(
        F.timestamp_seconds(F.lit(start_s) + F.col("id") * seconds).alias(name))


def fill_calendar(calendar: DataFrame, aggregates: DataFrame, key: str, counters: list[str]) -> DataFrame:
    """Left-join aggregates onto the calendar and turn missing counters into 0."""
    out = calendar.join(aggregates, key, "left")
    return out.fillna(0, subset=counters)
