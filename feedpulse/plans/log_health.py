"""Health of the logs: lost, repeated, bad, incomplete and late rows per day, and how late rows change sent reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, on_days, rounded_ctr, utc_day
from feedpulse.operators.calendar import day_calendar
from feedpulse.plans.etl import feed_faults, message_faults
from feedpulse.plans.kpis import APP_METRICS
from feedpulse.plans.monitoring import iqr_bands
from feedpulse.sources.tables import Logs

SPAN_FIRST, SPAN_LAST = dt.date(2026, 3, 2), dt.date(2026, 5, 24)
LOAD_HOUR = 3
REPORT_HOUR = 11
REPORTS = 8
ATTRIBUTES = ["gender", "age", "country", "city", "os", "source"]
COUNTS = ["n_rows", "n_repeated", "n_bad", "n_incomplete", "n_late"]


def daily_log_counts(log: DataFrame, faults: Column, attributes: list[str], first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day: all rows, repeats of equal rows, rows to quarantine, rows that lack an attribute, and rows that missed the daily load.

    Equal rows are counted first, so all else is judged once for each distinct row.
    """
    rows = on_days(log, first_day, last_day).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("times"))
    day = utc_day("ts")
    incomplete = F.lit(False)
    for name in attributes:
        incomplete = incomplete | F.col(name).isNull()
    loaded = F.timestamp_seconds((F.unix_date(day).cast("bigint") + 1) * 86400 + LOAD_HOUR * 3600)

    def times(flag: Column) -> Column:
        return F.sum(F.when(flag, F.col("times")).otherwise(0))

    return rows.groupBy(day.alias("event_date")).agg(
        F.sum("times").alias("n_rows"), (F.sum("times") - F.count(F.lit(1))).alias("n_repeated"), times(faults != "").alias("n_bad"),
        times(incomplete).alias("n_incomplete"), times(F.col("received_at") >= loaded).alias("n_late"))


def log_quality_report(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per log and day: the daily counts, the least number of rows that the five days before lead to expect, and whether rows were lost."""
    logs = {"feed_actions": daily_log_counts(feed, feed_faults(), [*ATTRIBUTES, "exp_group"], first_day, last_day),
            "message_actions": daily_log_counts(messages, message_faults(), ATTRIBUTES, first_day, last_day)}
    days = day_calendar(feed.sparkSession, first_day, last_day)
    parts = [days.join(counts, "event_date", "left").fillna(0, subset=COUNTS).withColumn("log", F.lit(name)) for name, counts in logs.items()]
    series = parts[0].unionByName(parts[1]).withColumn("bucket", F.col("event_date")).withColumn("value", F.col("n_rows").cast("double"))
    judged = iqr_bands(series, ["log"])
    lost = F.coalesce(F.col("n_rows") < F.col("raw_low"), F.lit(False))
    return judged.select("log", "event_date", *COUNTS, F.col("raw_low").alias("low"), lost.alias("rows_lost"))


# --------------------------------------------------------------- restatements

def first_report(received: Column, day: Column) -> Column:
    """Number of the first report on ``day`` that shows a row received then; report k is sent k days later, at ``REPORT_HOUR``."""
    micros = F.unix_micros(received) - (F.unix_date(day).cast("bigint") * 86400 + REPORT_HOUR * 3600) * 1_000_000
    return F.greatest(F.ceil(micros / 86_400_000_000), F.lit(1))


def _by_report(flag: Column) -> Column:
    """A count of rows for each report; ``flag`` is a function of the report's number."""
    return F.array(*[F.count_if(flag(k)) for k in range(1, REPORTS + 1)])


def restated_keys(log: DataFrame, key: str, last_day: dt.date, active: str, new: str) -> DataFrame:
    """Per day, by report: active keys, and those that the report took for new because no earlier row had arrived.

    Rows are reduced to one per key and day. A key is new in the reports from its own first arrival to that of an earlier day.
    """
    daily = on_days(log, None, last_day).groupBy(key, utc_day("ts").alias("event_date")).agg(F.min("received_at").alias("received"))
    before = Window.partitionBy(key).orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    day = F.col("event_date")
    seen = daily.select("event_date", first_report(F.col("received"), day).alias("shown"), F.min("received").over(before).alias("earlier"))
    seen = seen.select("event_date", "shown", F.when(F.col("earlier").isNotNull(), first_report(F.col("earlier"), day)).otherwise(REPORTS + 1).alias("known"))
    return seen.groupBy("event_date").agg(
        _by_report(lambda k: F.col("shown") <= k).alias(active), _by_report(lambda k: (F.col("shown") <= k) & (F.col("known") > k)).alias(new))


def restated_rows(log: DataFrame, first_day: dt.date, last_day: dt.date, flags: dict[str, Column]) -> DataFrame:
    """Per day, by report: the rows for which each flag holds."""
    rows = on_days(log, first_day, last_day).select(
        utc_day("ts").alias("event_date"), first_report(F.col("received_at"), utc_day("ts")).alias("shown"), *[flag.alias(name) for name, flag in flags.items()])
    return rows.groupBy("event_date").agg(*[_by_report(lambda k, name=name: F.col(name) & (F.col("shown") <= k)).alias(name) for name in flags])


def report_restatements(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day and metric of the daily app report: its value when first sent and in the last report, and the report from which it stayed."""
    parts = [restated_keys(feed, "user_id", last_day, "dau_feed", "new_users_feed"), restated_keys(messages, "user_id", last_day, "dau_mes", "new_users_mes"),
             restated_keys(feed, "post_id", last_day, "active_posts", "new_posts"),
             restated_rows(feed, first_day, last_day, {"views": is_view(), "likes": is_like()}),
             restated_rows(messages, first_day, last_day, {"messages_sent": F.lit(True)})]
    wide = day_calendar(feed.sparkSession, first_day, last_day)
    for part in parts:
        wide = wide.join(part, "event_date", "left")
    none = F.array_repeat(F.lit(0).cast("bigint"), REPORTS)
    wide = wide.select("event_date", *[F.coalesce(name, none).alias(name) for name in APP_METRICS if name != "ctr"])
    wide = wide.withColumn("ctr", F.zip_with("likes", "views", rounded_ctr))
    long = wide.select("event_date", *[F.col(name).cast("array<double>").alias(name) for name in APP_METRICS]).unpivot(
        "event_date", APP_METRICS, "metric", "shown")
    last = F.get("shown", F.lit(REPORTS - 1))
    other = F.filter(F.sequence(F.lit(1), F.lit(REPORTS)), lambda k: ~F.get("shown", k - 1).eqNullSafe(last))
    return long.select("event_date", "metric", F.get("shown", F.lit(0)).alias("first_value"), last.alias("last_value"),
                       (F.coalesce(F.array_max(other), F.lit(0)) + 1).cast("int").alias("settled_report"))


# ----------------------------------------------------------------------- jobs

def run_log_quality_report(spark: SparkSession, data_dir: str, first_day: dt.date | str = SPAN_FIRST, last_day: dt.date | str = SPAN_LAST) -> DataFrame:
    logs = Logs(spark, data_dir)
    return log_quality_report(logs.feed, logs.messages, as_date(first_day), as_date(last_day))


def run_report_restatements(spark: SparkSession, data_dir: str, first_day: dt.date | str = SPAN_FIRST, last_day: dt.date | str = SPAN_LAST) -> DataFrame:
    logs = Logs(spark, data_dir)
    return report_restatements(logs.feed, logs.messages, as_date(first_day), as_date(last_day))


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"


def _quality_sql(log: str, bad: str, attributes: list[str]) -> str:
    columns = f"FROM (SELECT *, {_DAY} AS event_date FROM {log})"
    return f"""
SELECT '{log}' AS log, CAST(d AS DATE) AS event_date, coalesce(n_rows, 0) AS n_rows, coalesce(n_rows - n_distinct, 0) AS n_repeated,
       coalesce(n_bad, 0) AS n_bad, coalesce(n_incomplete, 0) AS n_incomplete, coalesce(n_late, 0) AS n_late
FROM generate_series(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}', INTERVAL 1 DAY) t(d)
LEFT JOIN (SELECT event_date, count(*) AS n_rows, count(*) FILTER (WHERE {bad}) AS n_bad,
                  count(*) FILTER (WHERE {' OR '.join(f'{a} IS NULL' for a in attributes)}) AS n_incomplete,
                  count(*) FILTER (WHERE timezone('UTC', received_at) >= event_date + INTERVAL 27 HOUR) AS n_late {columns} GROUP BY 1) ON event_date = d
LEFT JOIN (SELECT event_date AS day, count(*) AS n_distinct FROM (SELECT DISTINCT * {columns}) GROUP BY 1) ON day = d
"""


LOG_QUALITY_REPORT_SQL = f"""
WITH n AS ({_quality_sql('feed_actions', f"post_id IS NULL OR coalesce({_ACTION}, '') NOT IN ('view', 'like')", [*ATTRIBUTES, 'exp_group'])}
           UNION ALL {_quality_sql('message_actions', 'recipient_id IS NULL', ATTRIBUTES)}),
q AS (SELECT *, CASE WHEN count(*) OVER w = 5 THEN quantile_cont(CAST(n_rows AS DOUBLE), 0.25) OVER w END AS q25,
             quantile_cont(CAST(n_rows AS DOUBLE), 0.75) OVER w AS q75
      FROM n WINDOW w AS (PARTITION BY log ORDER BY event_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (q25, q75), q25 - 4 * (q75 - q25) AS low, coalesce(n_rows < q25 - 4 * (q75 - q25), false) AS rows_lost FROM q
"""


def _new_sql(log: str, key: str, name: str) -> str:
    return f"""(SELECT born AS day, sent - born AS k, count(*) AS {name} FROM (
        SELECT sent, min({_DAY}) AS born FROM {log} JOIN r ON timezone('UTC', received_at) <= sent + INTERVAL {REPORT_HOUR} HOUR GROUP BY sent, {key}) GROUP BY ALL)"""


_SHOWN = f"JOIN r ON timezone('UTC', received_at) <= sent + INTERVAL {REPORT_HOUR} HOUR AND sent - {_DAY} BETWEEN 1 AND {REPORTS}"

REPORT_RESTATEMENTS_SQL = f"""
WITH r AS (SELECT CAST(d AS DATE) AS sent FROM generate_series(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}' + {REPORTS}, INTERVAL 1 DAY) t(d)),
w AS (SELECT sent - CAST(k AS INT) AS day, k FROM r, generate_series(1, {REPORTS}) t(k) WHERE day BETWEEN DATE '{SPAN_FIRST}' AND DATE '{SPAN_LAST}'),
f AS (SELECT {_DAY} AS day, sent - {_DAY} AS k, count(DISTINCT user_id) AS dau_feed, count(DISTINCT post_id) AS active_posts,
             count(*) FILTER (WHERE {_ACTION} = 'view') AS views, count(*) FILTER (WHERE {_ACTION} = 'like') AS likes FROM feed_actions {_SHOWN} GROUP BY 1, 2),
m AS (SELECT {_DAY} AS day, sent - {_DAY} AS k, count(DISTINCT user_id) AS dau_mes, count(*) AS messages_sent FROM message_actions {_SHOWN} GROUP BY 1, 2),
a AS (SELECT *, round_even(CAST(likes AS DOUBLE) / nullif(views, 0), 3) AS ctr FROM w LEFT JOIN f USING (day, k) LEFT JOIN m USING (day, k)
      LEFT JOIN {_new_sql('feed_actions', 'user_id', 'new_users_feed')} USING (day, k) LEFT JOIN {_new_sql('feed_actions', 'post_id', 'new_posts')} USING (day, k)
      LEFT JOIN {_new_sql('message_actions', 'user_id', 'new_users_mes')} USING (day, k)),
l AS (SELECT day, k, metric, value FROM a, LATERAL (VALUES {', '.join(f"('{m}', {'ctr' if m == 'ctr' else f'CAST(coalesce({m}, 0) AS DOUBLE)'})" for m in APP_METRICS)}) v(metric, value)),
e AS (SELECT *, max(value) FILTER (WHERE k = {REPORTS}) OVER (PARTITION BY day, metric) AS last_value FROM l)
SELECT day AS event_date, metric, max(value) FILTER (WHERE k = 1) AS first_value, any_value(last_value) AS last_value,
       CAST(coalesce(max(k) FILTER (WHERE value IS DISTINCT FROM last_value), 0) + 1 AS INT) AS settled_report
FROM e GROUP BY day, metric
"""
