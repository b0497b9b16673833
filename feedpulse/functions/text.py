"""Formatting used in report and alert texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_int(col: Column) -> Column:
    """Integer with a space between groups of three digits: 1234567 -> '1 234 567'."""
    return F.translate(F.format_number(col.cast("bigint"), 0), ",", " ")


def short_decimal(col: Column) -> Column:
    """Shortest decimal text of a double; 'n/a' when NULL."""
    return F.coalesce(col.cast("string"), F.lit("n/a"))


def fixed2(col: Column) -> Column:
    """Exactly two decimals, ties to even; 'n/a' when NULL."""
    return F.when(col.isNotNull(), F.format_string("%.2f", F.bround(col, 2))).otherwise(F.lit("n/a"))


def day_label(col: Column) -> Column:
    """English day label such as 'Tue 30 Jan'."""
    return F.date_format(col, "EEE dd MMM")


def clock(col: Column) -> Column:
    return F.date_format(col, "HH:mm")
