"""Event-log column expressions: normalized actions, UTC days, time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of an action value before matching.
WHITESPACE = " \t\n\r\f\v"


def normalized_action(col: str | Column = "action") -> Column:
    """Action trimmed of surrounding white space and lower-cased."""
    return F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE)))


def is_view(col: str | Column = "action") -> Column:
    return F.coalesce(normalized_action(col) == "view", F.lit(False))


def is_like(col: str | Column = "action") -> Column:
    return F.coalesce(normalized_action(col) == "like", F.lit(False))


def utc_day(col: str | Column = "ts") -> Column:
    """Calendar day of a timestamp (sessions run in UTC, see ``pin_utc``)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ts_on_days(first_day: dt.date | None, last_day: dt.date | None, col: str = "ts") -> Column:
    """Rows whose day of ``col`` lies in [first_day, last_day]; open ends allowed.

    Written as a half-open range on the raw timestamp so that Parquet
    min/max statistics can skip row groups.
    """
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col(col) >= F.lit(day_start(first_day)))
    if last_day is not None:
        cond = cond & (F.col(col) < F.lit(day_start(last_day + dt.timedelta(days=1))))
    return cond


def on_days(df: DataFrame, first_day: dt.date | None, last_day: dt.date | None, col: str = "ts") -> DataFrame:
    """Rows of ``df`` whose day of ``col`` lies in [first_day, last_day].

    Filters the raw timestamp (row-group statistics) and, when the input is a
    day-partitioned table with an ``event_date`` column, the partition
    column too, so only the partitions of those days are listed and read.
    """
    cond = ts_on_days(first_day, last_day, col)
    if "event_date" in df.columns:
        if first_day is not None:
            cond = cond & (F.col("event_date") >= F.lit(first_day))
        if last_day is not None:
            cond = cond & (F.col("event_date") <= F.lit(last_day))
    return df.where(cond)


def floor_seconds(col: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def rounded_ctr(likes: str | Column = "likes", views: str | Column = "views") -> Column:
    """likes / views rounded to 3 decimals, ties to even; NULL without views."""
    return F.bround(ratio(likes, views), 3)


def interval_seconds(every: str) -> int:
    """Length in seconds of '15 minutes', '1 hour', '30 seconds', ..."""
    amount, unit = every.split()
    unit = unit.rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale
