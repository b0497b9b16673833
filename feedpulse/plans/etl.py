"""Daily segment ETL: per-user activity, latest attributes and segment counters.

The daily job reduces one day of both logs to per-user counters with a single
tagged aggregate (one shuffle on ``user_id``), attaches each user's latest
attributes, and rolls the counters up per value of gender, age and os with
grouping sets. Loads overwrite only the partitions of the days they hold, so
reruns and backfills are idempotent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, is_like, is_view, normalized_action, on_days, ratio, utc_day
from feedpulse.operators.users import ATTRIBUTES, actor_rows, latest_attributes
from feedpulse.session import job_path, source_tag
from feedpulse.sources.sinks import write_partitions
from feedpulse.sources.tables import Logs

ETL_DAY = dt.date(2026, 5, 24)
SPAN_FIRST = dt.date(2026, 3, 2)
SPAN_LAST = dt.date(2026, 5, 24)

COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


# ---------------------------------------------------------- per-user counters

def user_feed_activity(feed: DataFrame, day: dt.date) -> DataFrame:
    """Views and likes per user active in the feed on ``day`` (users with only other actions get 0)."""
    return (on_days(feed, day, day)
            .groupBy("user_id")
            .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
            .select(F.lit(day).alias("event_date"), "user_id", "views", "likes"))


def _day_messages(messages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return on_days(messages, first_day, last_day).where(F.col("recipient_id").isNotNull())


def messages_sent_per_user(messages: DataFrame, day: dt.date) -> DataFrame:
    """Per sender on ``day``: messages with a recipient and distinct recipients."""
    return (_day_messages(messages, day, day).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("recipient_id").alias("users_sent")))


def messages_received_per_user(messages: DataFrame, day: dt.date) -> DataFrame:
    """Per recipient on ``day``: messages received and distinct senders."""
    return (_day_messages(messages, day, day).groupBy("recipient_id")
            .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received")))


def tagged_activity(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date,
                    with_feed: bool = True) -> DataFrame:
    """Per (event_date, user_id): the six counters from feed rows, sent and received messages.

    The three roles are unioned as tagged rows and reduced by one aggregate,
    so the per-user counters need a single shuffle however many roles a user
    plays. A user who receives a third of all messages is pre-aggregated
    map-side like any other key.
    """
    msgs = _day_messages(messages, first_day, last_day)
    zero = F.lit(0)
    null_id = F.lit(None).cast("bigint")
    parts = []
    if with_feed:
        parts.append(on_days(feed, first_day, last_day).select(
            utc_day("ts").alias("event_date"), "user_id",
            is_view().cast("int").alias("v"), is_like().cast("int").alias("l"),
            zero.alias("s"), null_id.alias("partner_s"), zero.alias("r"), null_id.alias("partner_r")))
    parts.append(msgs.select(
        utc_day("ts").alias("event_date"), "user_id", zero.alias("v"), zero.alias("l"),
        F.lit(1).alias("s"), F.col("recipient_id").alias("partner_s"), zero.alias("r"), null_id.alias("partner_r")))
    parts.append(msgs.select(
        utc_day("ts").alias("event_date"), F.col("recipient_id").alias("user_id"), zero.alias("v"), zero.alias("l"),
        zero.alias("s"), null_id.alias("partner_s"), F.lit(1).alias("r"), F.col("user_id").alias("partner_r")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("event_date", "user_id")
            .agg(F.sum("v").cast("bigint").alias("views"), F.sum("l").cast("bigint").alias("likes"),
                 F.sum("s").cast("bigint").alias("messages_sent"),
                 F.count_distinct("partner_s").alias("users_sent"),
                 F.sum("r").cast("bigint").alias("messages_received"),
                 F.count_distinct("partner_r").alias("users_received")))


def user_dimension(feed: DataFrame, messages: DataFrame, day: dt.date) -> DataFrame:
    """One row per actor up to ``day`` with latest gender, age, os and first-seen day."""
    return latest_attributes(feed, messages, day).select("user_id", *ATTRIBUTES, "first_seen")


def user_message_activity(feed: DataFrame, messages: DataFrame, day: dt.date) -> DataFrame:
    """Per user who sent or received a message on ``day``: both sides' counters and attributes."""
    acts = tagged_activity(feed, messages, day, day, with_feed=False)
    attrs = latest_attributes(feed, messages, day)
    return (acts.join(attrs, "user_id", "left")
            .select("user_id", *ATTRIBUTES, "messages_sent", "users_sent", "messages_received", "users_received"))


def user_daily_activity(feed: DataFrame, messages: DataFrame, day: dt.date) -> DataFrame:
    """Per active user on ``day``: six zero-filled counters and latest attributes."""
    acts = tagged_activity(feed, messages, day, day)
    attrs = latest_attributes(feed, messages, day)
    return (acts.join(attrs, "user_id", "left")
            .select("event_date", "user_id", *ATTRIBUTES, "views", "likes", "messages_sent", "users_sent",
                    "messages_received", "users_received"))


# -------------------------------------------------------------- attributes as of each day

def daily_attribute_maxima(feed: DataFrame, messages: DataFrame, last_day: dt.date) -> DataFrame:
    """Per (user_id, event_date) with actor rows: (ts, value) of the day's latest non-NULL attributes."""
    rows = actor_rows(feed, messages, None, last_day)
    return (rows.groupBy("user_id", utc_day("ts").alias("event_date"))
            .agg(*[F.max(F.when(F.col(a).isNotNull(), F.struct("ts", a))).alias(a) for a in ATTRIBUTES]))


def activity_with_attributes(feed: DataFrame, messages: DataFrame, first_day: dt.date,
                             last_day: dt.date, history: DataFrame | None = None) -> DataFrame:
    """Per active (event_date, user_id) in the range: six counters and attributes as of that day.

    An as-of join without a range condition: the day's activity rows and the
    user's daily attribute maxima are unioned and ordered per user (a window
    partitioned by ``user_id``); each active day takes the last non-NULL
    attribute at or before it, so every day of a backfill sees the
    attributes of its own day.
    """
    acts = tagged_activity(feed, messages, first_day, last_day)
    hist = daily_attribute_maxima(feed, messages, last_day) if history is None else history.where(
        F.col("event_date") <= F.lit(last_day))
    keyed = (acts.select("user_id", "event_date", F.lit(True).alias("_active"), *COUNTERS)
             .unionByName(hist.select("user_id", "event_date", F.lit(False).alias("_active"), *ATTRIBUTES),
                          allowMissingColumns=True))
    w = (Window.partitionBy("user_id").orderBy("event_date", "_active")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = keyed.select("user_id", "event_date", "_active", *COUNTERS,
                          *[F.last(a, ignorenulls=True).over(w)[a].alias(a) for a in ATTRIBUTES])
    return filled.where("_active").drop("_active")


def segment_rollup(activity: DataFrame, dims: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Sums of the six counters per day and value of each dimension, in long form.

    One grouping-sets aggregate (``Expand`` then a partial and final
    aggregate); NULL attribute values are labelled 'unknown'.
    """
    labelled = activity.select("event_date", *COUNTERS,
                               *[F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias(d) for d in dims])
    sets = [[F.col("event_date"), F.col(d)] for d in dims]
    agg = labelled.groupingSets(sets, "event_date", *dims).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in dims:
        name = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(name)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(value)
    return agg.select("event_date", name.alias("dimension"), value.alias("dimension_value"), *COUNTERS)


def _segment(dims: list[str]) -> tuple[F.Column, F.Column]:
    """Name and value of the one dimension that a row of grouping sets is grouped by; each has a flag ``_g_`` and its name."""
    name, value = F.lit(None).cast("string"), F.lit(None).cast("string")
    for d in dims:
        name = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(name)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(value)
    return name.alias("dimension"), value.alias("dimension_value")


def _labelled(dims: list[str]) -> list[F.Column]:
    return [F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias(d) for d in dims]


def segment_daily_kpis(feed: DataFrame) -> DataFrame:
    """Daily feed KPIs per value of gender, age and os carried on each row, over the whole log.

    Rows are first reduced to one per day, attributes and user, and one per day, attributes and post. Only these are
    expanded to the three dimensions, whose distinct counts then need a single pass.
    """
    dims = list(ATTRIBUTES)
    seen = F.inline(F.array(F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
                            F.struct(F.lit("post").alias("kind"), F.col("post_id").alias("id"))))
    rows = feed.select(utc_day("ts").alias("event_date"), is_view().cast("int").alias("v"), is_like().cast("int").alias("l"), *_labelled(dims), seen)
    reduced = rows.groupBy("event_date", *dims, "kind", "id").agg(F.sum("v").alias("v"), F.sum("l").alias("l"))
    sets = [[F.col("event_date"), F.col("kind"), F.col(d)] for d in dims]
    counted = reduced.groupingSets(sets, "event_date", "kind", *dims).agg(
        F.count_distinct("id").alias("n"), F.sum("v").alias("views"), F.sum("l").alias("likes"), *[F.grouping(d).alias(f"_g_{d}") for d in dims])

    def of(kind: str, col: str) -> F.Column:
        return F.max(F.when(F.col("kind") == kind, F.col(col)))

    return counted.groupBy("event_date", *_segment(dims)).agg(
        of("user", "n").alias("dau"), of("user", "views").alias("views"), of("user", "likes").alias("likes"), of("post", "n").alias("active_posts")).select(
        "event_date", "dimension", "dimension_value", "dau", "views", "likes", ratio("likes", "views").alias("ctr"), "active_posts")


def segment_new_posts(feed: DataFrame) -> DataFrame:
    """Per day and segment value: posts on which users of the segment acted for the first time."""
    dims = list(ATTRIBUTES)
    reduced = feed.select("ts", "post_id", *_labelled(dims)).groupBy("post_id", *dims).agg(F.min("ts").alias("ts"))
    first = reduced.groupingSets([[F.col("post_id"), F.col(d)] for d in dims], "post_id", *dims).agg(
        utc_day(F.min("ts")).alias("event_date"), *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return first.groupBy("event_date", *_segment(dims)).agg(F.count(F.lit(1)).alias("new_posts"))


# --------------------------------------------------------------------- loads

SEGMENT_COLUMNS = ["event_date", "dimension", "dimension_value", *COUNTERS]


def segment_counters(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date,
                     history: DataFrame | None = None) -> DataFrame:
    """Segment counters of every day in the range, attributes as of each day."""
    return segment_rollup(activity_with_attributes(feed, messages, first_day, last_day, history)).select(
        *SEGMENT_COLUMNS)


def write_segments(counters: DataFrame, first_day: dt.date, last_day: dt.date, target: str) -> None:
    """Replace the days [first_day, last_day] of the segment table.

    Each day also gets one row without a dimension, which readers skip. So a day that has no
    active users any more is replaced as well, instead of keeping the rows of an earlier load.
    """
    days = counters.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("event_date"))
    write_partitions(counters.unionByName(days, allowMissingColumns=True), target, ["event_date"])


def load_segments(feed: DataFrame, messages: DataFrame, first_day: dt.date, last_day: dt.date, target: str,
                  days_per_job: int = 31) -> None:
    """Load the segment counters of [first_day, last_day] into ``target``, chunk by chunk.

    Each chunk replaces exactly the partitions of its days, so a stopped
    backfill resumes by running again, and days outside the range are
    untouched.
    """
    chunked = (last_day - first_day).days + 1 > days_per_job
    # one reduction of the attribute history serves every chunk of a long backfill
    history = daily_attribute_maxima(feed, messages, last_day).persist(StorageLevel.MEMORY_AND_DISK) \
        if chunked else None
    start = first_day
    while start <= last_day:
        end = min(last_day, start + dt.timedelta(days=days_per_job - 1))
        write_segments(segment_counters(feed, messages, start, end, history), start, end, target)
        start = end + dt.timedelta(days=1)
    if history is not None:
        history.unpersist()


def read_segments(spark: SparkSession, target: str) -> DataFrame:
    schema = ("dimension string, dimension_value string, views bigint, likes bigint, messages_received bigint, "
              "messages_sent bigint, users_received bigint, users_sent bigint, event_date date")
    return spark.read.schema(schema).parquet(target).where("dimension IS NOT NULL").select(*SEGMENT_COLUMNS)


# ------------------------------------------------------ incremental user table

USER_STATE_SCHEMA = ("user_id bigint, first_feed_day date, first_message_day date, last_seen_day date, "
                     "gender struct<ts:timestamp,gender:int>, age struct<ts:timestamp,age:int>, "
                     "os struct<ts:timestamp,os:string>")


PROGRESS_SCHEMA = ("through date, feed struct<newest:timestamp,at_newest:bigint,unknown:bigint>, "
                   "messages struct<newest:timestamp,at_newest:bigint,unknown:bigint>")


@dataclass(frozen=True)
class Arrivals:
    """What a log has delivered: its newest arrival time, the rows that share it and the rows without one."""

    newest: dt.datetime | None = None
    at_newest: int = 0
    unknown: int = 0


def user_days_delta(feed: DataFrame, messages: DataFrame, first_day: dt.date | None, last_day: dt.date) -> DataFrame:
    """Days [first_day, last_day] of both logs reduced to the user-state shape."""
    rows = actor_rows(feed, messages, first_day, last_day)
    return (rows.groupBy("user_id").agg(
        F.min(F.when(F.col("log") == "feed", utc_day("ts"))).alias("first_feed_day"),
        F.min(F.when(F.col("log") == "message", utc_day("ts"))).alias("first_message_day"),
        F.max(utc_day("ts")).alias("last_seen_day"),
        *[F.max(F.when(F.col(a).isNotNull(), F.struct("ts", a))).alias(a) for a in ATTRIBUTES]))


def merge_user_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert users into the state; min/max merges make it idempotent, associative and order-free."""
    return (state.unionByName(delta).groupBy("user_id").agg(
        F.min("first_feed_day").alias("first_feed_day"), F.min("first_message_day").alias("first_message_day"),
        F.max("last_seen_day").alias("last_seen_day"), *[F.max(a).alias(a) for a in ATTRIBUTES]))


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class UserTableStep:
    """A stored version of the user table: the last day it covers and, per log, the arrivals it has seen."""

    number: int
    through: dt.date
    feed: Arrivals
    messages: Arrivals


def latest_step(spark: SparkSession, root: str) -> UserTableStep | None:
    """The newest complete version; its progress row is written after its users, so a stopped step does not count."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return None
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("step=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "progress/_SUCCESS")):
            numbers.append(int(name[len("step="):]))
    if not numbers:
        return None
    row = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/step={max(numbers)}/progress").first()
    return UserTableStep(max(numbers), row.through, Arrivals(*row.feed), Arrivals(*row.messages))


def merged_through(spark: SparkSession, root: str) -> dt.date | None:
    """Last day merged into the stored user table."""
    step = latest_step(spark, root)
    return step.through if step else None


def arrived_since(log: DataFrame, seen: Arrivals) -> DataFrame:
    """Rows that may have arrived after ``seen``: its last second again, and rows without an arrival time."""
    if seen.newest is None:
        return log
    return log.where(F.col("received_at").isNull() | (F.col("received_at") >= F.lit(seen.newest)))


def arrivals(log: DataFrame, seen: Arrivals = Arrivals()) -> Arrivals:
    """The newest arrival time of a log, the rows that share it and the rows without one."""
    per_time = arrived_since(log, seen).groupBy("received_at").agg(F.count(F.lit(1)).alias("n"))
    newest = F.max(F.when(F.col("received_at").isNotNull(), F.struct("received_at", "n")))
    row = per_time.agg(newest["received_at"], newest["n"], F.sum(F.when(F.col("received_at").isNull(), F.col("n")))).first()
    return Arrivals(row[0], row[1] or 0, row[2] or 0)


def merge_user_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, root: str, first_day: dt.date,
                    last_day: dt.date, days_per_step: int = 31) -> dt.date | None:
    """Bring the stored user table up to ``last_day`` and to all rows that have arrived; returns the day it reaches.

    Days after the last merged one are merged in order, ``days_per_step`` at a
    time, which equals merging them one by one because the merge is
    associative. Rows of earlier days that arrived since the last merge join
    the first step; merging a row twice changes nothing. Without new days or
    arrivals the table stays as it is. Each step writes a new version and
    never rewrites the one it reads, so a stopped run resumes where it was.
    """
    step = latest_step(spark, root)
    if step is None:
        through, number = first_day - dt.timedelta(days=1), 0
        state = spark.createDataFrame([], USER_STATE_SCHEMA)
        seen = arrivals(feed), arrivals(messages)
        late = None
    else:
        through, number = step.through, step.number
        state = _stored_users(spark, root, number)
        seen = arrivals(feed, step.feed), arrivals(messages, step.messages)
        late = user_days_delta(arrived_since(feed, step.feed), arrived_since(messages, step.messages), None, through) \
            if seen != (step.feed, step.messages) else None
    while through < last_day or late is not None:
        end = max(through, min(last_day, through + dt.timedelta(days=days_per_step)))
        if late is not None:
            state, late = merge_user_state(state, late), None
        if end > through:
            state = merge_user_state(state, user_days_delta(feed, messages, through + dt.timedelta(days=1), end))
        through, number = end, number + 1
        state.write.mode("overwrite").parquet(f"{root}/step={number}/users")
        progress = spark.createDataFrame([(through, *map(astuple, seen))], PROGRESS_SCHEMA)
        progress.coalesce(1).write.mode("overwrite").parquet(f"{root}/step={number}/progress")
        state = _stored_users(spark, root, number)
    return through if number else None


def _stored_users(spark: SparkSession, root: str, number: int) -> DataFrame:
    return spark.read.schema(USER_STATE_SCHEMA).parquet(f"{root}/step={number}/users")


def _with_plain_attributes(state: DataFrame) -> DataFrame:
    return state.select("user_id", "first_feed_day", "first_message_day", "last_seen_day",
                        *[F.col(a)[a].alias(a) for a in ATTRIBUTES])


def user_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the stored user table."""
    return _with_plain_attributes(_stored_users(spark, root, latest_step(spark, root).number))


# ---------------------------------------------------------------------- ingest

INGEST_REASONS_FEED = [("ts", "ts is null"), ("user_id", "user_id is null"), ("post_id", "post_id is null")]


def feed_faults() -> F.Column:
    """Why a raw feed row must be quarantined; empty for a good one."""
    checks = [F.when(F.col(c).isNull(), F.lit(msg)) for c, msg in INGEST_REASONS_FEED]
    checks.append(F.when(~F.coalesce(normalized_action("action").isin("view", "like"), F.lit(False)), F.lit("action is not view or like")))
    return F.concat_ws("; ", *checks)


def message_faults() -> F.Column:
    """Why a raw message row must be quarantined; empty for a good one."""
    return F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in ("ts", "user_id", "recipient_id")])


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw feed rows into clean rows (normalized action, event_date) and rows to quarantine."""
    action = normalized_action("action")
    tagged = feed.withColumn("_reason", feed_faults())
    clean = (tagged.where(F.col("_reason") == "")
             .select(utc_day("ts").alias("event_date"), *[action.alias("action") if c == "action" else F.col(c)
                                                          for c in feed.columns]))
    bad = tagged.where(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return clean, bad


def validate_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw message rows into clean rows (with event_date) and rows to quarantine."""
    tagged = messages.withColumn("_reason", message_faults())
    clean = tagged.where(F.col("_reason") == "").select(utc_day("ts").alias("event_date"), *messages.columns)
    bad = tagged.where(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return clean, bad


def ingest(clean: DataFrame, bad: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write the clean table partitioned by event_date and the quarantine table, replacing earlier output."""
    spark = clean.sparkSession
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(target))
    bad.write.mode("overwrite").parquet(quarantine)
    schema = clean.schema
    ordered = [f.name for f in schema.fields if f.name != "event_date"] + ["event_date"]
    from pyspark.sql import types as T

    read_schema = T.StructType([schema[n] for n in ordered])
    return spark.read.schema(read_schema).parquet(target).select(*clean.columns)


# ----------------------------------------------------------------------- jobs

def run_user_feed_activity(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    return user_feed_activity(Logs(spark, data_dir).feed, as_date(day))


def run_user_dimension(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    logs = Logs(spark, data_dir)
    return user_dimension(logs.feed, logs.messages, as_date(day))


def run_messages_sent_per_user(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    return messages_sent_per_user(Logs(spark, data_dir).messages, as_date(day))


def run_messages_received_per_user(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    return messages_received_per_user(Logs(spark, data_dir).messages, as_date(day))


def run_user_message_activity(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    logs = Logs(spark, data_dir)
    return user_message_activity(logs.feed, logs.messages, as_date(day))


def run_user_daily_activity(spark: SparkSession, data_dir: str, day=ETL_DAY) -> DataFrame:
    logs = Logs(spark, data_dir)
    return user_daily_activity(logs.feed, logs.messages, as_date(day))


def run_segment_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_daily_kpis(Logs(spark, data_dir).feed)


def segment_table_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, "segments", source_tag(data_dir))


def user_table_root(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, "user_first_seen", source_tag(data_dir))


def ensure_user_table(spark: SparkSession, feed: DataFrame, messages: DataFrame, root: str,
                      day: dt.date) -> dt.date | None:
    """Merge new days up to ``day`` and late rows into the stored user table; returns the day it reaches."""
    through = merged_through(spark, root)
    if through is not None and through > day:
        return through
    first = day
    if through is None:
        earliest = actor_rows(feed, messages).agg(F.min("ts")).first()[0]
        if earliest is None:
            return None
        first = min(day, earliest.date())
    return merge_user_days(spark, feed, messages, root, first, day)


def current_users(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """The stored user table, merged at least up to ``day`` and with all rows that have arrived for the days it covers."""
    logs, root = Logs(spark, data_dir), user_table_root(spark, data_dir)
    day = max(day, merged_through(spark, root) or day)
    if ensure_user_table(spark, logs.feed, logs.messages, root, day) is None:
        return _with_plain_attributes(spark.createDataFrame([], USER_STATE_SCHEMA))
    return user_table(spark, root)


def segment_counters_from_users(feed: DataFrame, messages: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """One day's segment counters with attributes from a user table merged through that day."""
    acts = tagged_activity(feed, messages, day, day)
    return segment_rollup(acts.join(users.select("user_id", *ATTRIBUTES), "user_id", "left")).select(
        *SEGMENT_COLUMNS)


def run_daily_segment_etl(spark: SparkSession, data_dir: str, day=ETL_DAY, incremental: bool = True) -> DataFrame:
    """Daily job: load one day's segment counters into the day-partitioned segment table.

    With ``incremental`` the stored user table is merged forward by the new
    day and supplies the attributes, so the job reads one day of events and
    the user table instead of the whole history. A day older than the table
    (a late backfill) is computed from the history instead.
    """
    day = as_date(day)
    logs = Logs(spark, data_dir, every_file=True)
    feed, messages = logs.feed, logs.messages
    target = segment_table_path(spark, data_dir)
    root = user_table_root(spark, data_dir)
    through = ensure_user_table(spark, feed, messages, root, day) if incremental else None
    if through == day:
        write_segments(segment_counters_from_users(feed, messages, user_table(spark, root), day), day, day, target)
    else:
        load_segments(feed, messages, day, day, target)
    return read_segments(spark, target).where(F.col("event_date") == F.lit(day))


def run_segment_etl_backfill(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST,
                             last_day=SPAN_LAST) -> DataFrame:
    """Backfill or catch-up: load every day of the range, then return the whole segment table."""
    logs = Logs(spark, data_dir, every_file=True)
    target = segment_table_path(spark, data_dir)
    load_segments(logs.feed, logs.messages, as_date(first_day), as_date(last_day), target)
    return read_segments(spark, target)


def run_user_first_seen_merge(spark: SparkSession, data_dir: str, last_day=SPAN_LAST,
                              first_day: dt.date | None = None) -> DataFrame:
    """Bring the stored user table up to ``last_day``, starting at the first day of the logs."""
    last_day = as_date(last_day)
    logs = Logs(spark, data_dir)
    root = user_table_root(spark, data_dir)
    through = merged_through(spark, root)
    if through is not None and through > last_day:
        # the stored table is already past the asked day: build that day's table from the logs
        return _with_plain_attributes(user_days_delta(logs.feed, logs.messages, None, last_day))
    if first_day is None:
        through = ensure_user_table(spark, logs.feed, logs.messages, root, last_day)
    else:
        through = merge_user_days(spark, logs.feed, logs.messages, root, as_date(first_day), last_day)
    if through is None:
        return _with_plain_attributes(spark.createDataFrame([], USER_STATE_SCHEMA))
    return user_table(spark, root)


def run_feed_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw feed files, quarantine bad rows, write the clean day-partitioned feed table."""
    clean, bad = validate_feed(Logs(spark, data_dir, every_file=True).feed)
    tag = source_tag(data_dir)
    return ingest(clean, bad, job_path(spark, "clean", tag, "feed_actions"),
                  job_path(spark, "quarantine", tag, "feed_actions"))


def run_message_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw message files, quarantine bad rows, write the clean day-partitioned message table."""
    clean, bad = validate_messages(Logs(spark, data_dir, every_file=True).messages)
    tag = source_tag(data_dir)
    return ingest(clean, bad, job_path(spark, "clean", tag, "message_actions"),
                  job_path(spark, "quarantine", tag, "message_actions"))


# ------------------------------------------------ SQL statements of the results
# DuckDB SQL over views named like the tables, with the default parameters.

_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"
_D = "DATE '2026-05-24'"


def _latest(col: str) -> str:
    return f"struct_extract(max(struct_pack(t := ts, v := {col})) FILTER (WHERE {col} IS NOT NULL), 'v')"


_ACTORS = """(SELECT user_id, ts, gender, age, os, 'feed' AS log FROM feed_actions
              UNION ALL SELECT user_id, ts, gender, age, os, 'message' AS log FROM message_actions)"""

USER_FEED_ACTIVITY_SQL = f"""
SELECT {_D} AS event_date, user_id,
       count(*) FILTER (WHERE {_ACTION} = 'view') AS views, count(*) FILTER (WHERE {_ACTION} = 'like') AS likes
FROM feed_actions WHERE {_DAY} = {_D} GROUP BY user_id
"""

USER_DIMENSION_SQL = f"""
SELECT user_id, {_latest('gender')} AS gender, {_latest('age')} AS age, {_latest('os')} AS os,
       CAST(timezone('UTC', min(ts)) AS DATE) AS first_seen
FROM {_ACTORS} a WHERE {_DAY} <= {_D} GROUP BY user_id
"""

MESSAGES_SENT_PER_USER_SQL = f"""
SELECT user_id, count(*) AS messages_sent, count(DISTINCT recipient_id) AS users_sent
FROM message_actions WHERE recipient_id IS NOT NULL AND {_DAY} = {_D} GROUP BY user_id
"""

MESSAGES_RECEIVED_PER_USER_SQL = f"""
SELECT recipient_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
FROM message_actions WHERE recipient_id IS NOT NULL AND {_DAY} = {_D} GROUP BY recipient_id
"""

_PARTS = f"""
fa AS ({USER_FEED_ACTIVITY_SQL}),
s AS ({MESSAGES_SENT_PER_USER_SQL}),
r AS (SELECT recipient_id AS user_id, messages_received, users_received FROM ({MESSAGES_RECEIVED_PER_USER_SQL})),
dim AS ({USER_DIMENSION_SQL})
"""

USER_MESSAGE_ACTIVITY_SQL = f"""
WITH {_PARTS}
SELECT u.user_id, dim.gender, dim.age, dim.os,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM (SELECT coalesce(s.user_id, r.user_id) AS user_id, messages_sent, users_sent, messages_received, users_received
      FROM s FULL JOIN r ON s.user_id = r.user_id) u LEFT JOIN dim ON u.user_id = dim.user_id
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH {_PARTS},
ids AS (SELECT user_id FROM fa UNION SELECT user_id FROM s UNION SELECT user_id FROM r)
SELECT {_D} AS event_date, ids.user_id, dim.gender, dim.age, dim.os,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM ids LEFT JOIN fa USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id)
     LEFT JOIN dim USING (user_id)
"""

_SEG_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COUNTERS)


def _segment_union(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT event_date, '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'unknown') AS dimension_value, "
        f"{_SEG_SUMS} FROM {source} GROUP BY 1, 2, 3" for d in ATTRIBUTES)


DAILY_SEGMENT_ETL_SQL = f"""
WITH uda AS ({USER_DAILY_ACTIVITY_SQL})
{_segment_union('uda')}
"""

SEGMENT_ETL_BACKFILL_SQL = f"""
WITH m AS (SELECT *, {_DAY} AS event_date FROM message_actions WHERE recipient_id IS NOT NULL),
roles AS (
  SELECT {_DAY} AS event_date, user_id, CAST(coalesce({_ACTION} = 'view', false) AS INT) AS v,
         CAST(coalesce({_ACTION} = 'like', false) AS INT) AS l,
         0 AS s, NULL::BIGINT AS ps, 0 AS r, NULL::BIGINT AS pr FROM feed_actions
  UNION ALL SELECT event_date, user_id, 0, 0, 1, recipient_id, 0, NULL FROM m
  UNION ALL SELECT event_date, recipient_id, 0, 0, 0, NULL, 1, user_id FROM m),
acts AS (SELECT event_date, user_id, sum(v) AS views, sum(l) AS likes, sum(s) AS messages_sent,
                count(DISTINCT ps) AS users_sent, sum(r) AS messages_received, count(DISTINCT pr) AS users_received
         FROM roles WHERE event_date BETWEEN DATE '2026-03-02' AND {_D} GROUP BY 1, 2),
per_day AS (SELECT user_id, {_DAY} AS event_date,
                   max(struct_pack(t := ts, v := gender)) FILTER (WHERE gender IS NOT NULL) AS g,
                   max(struct_pack(t := ts, v := age)) FILTER (WHERE age IS NOT NULL) AS a,
                   max(struct_pack(t := ts, v := os)) FILTER (WHERE os IS NOT NULL) AS o
            FROM {_ACTORS} x WHERE {_DAY} <= {_D} GROUP BY 1, 2),
run AS (SELECT user_id, event_date,
               max(g) OVER w AS g, max(a) OVER w AS a, max(o) OVER w AS o
        FROM per_day WINDOW w AS (PARTITION BY user_id ORDER BY event_date ROWS UNBOUNDED PRECEDING)),
joined AS (SELECT acts.*, struct_extract(run.g, 'v') AS gender, struct_extract(run.a, 'v') AS age,
                  struct_extract(run.o, 'v') AS os
           FROM acts ASOF LEFT JOIN run ON acts.user_id = run.user_id AND acts.event_date >= run.event_date)
{_segment_union('joined')}
"""

SEGMENT_DAILY_KPIS_SQL = " UNION ALL ".join(
    f"""SELECT {_DAY} AS event_date, '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'unknown') AS dimension_value,
       count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE {_ACTION} = 'view') AS views,
       count(*) FILTER (WHERE {_ACTION} = 'like') AS likes,
       CAST(count(*) FILTER (WHERE {_ACTION} = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE {_ACTION} = 'view'), 0) AS ctr,
       count(DISTINCT post_id) AS active_posts
FROM feed_actions GROUP BY 1, 2, 3""" for d in ATTRIBUTES)

USER_FIRST_SEEN_MERGE_SQL = f"""
SELECT user_id,
       CAST(timezone('UTC', min(ts) FILTER (WHERE log = 'feed')) AS DATE) AS first_feed_day,
       CAST(timezone('UTC', min(ts) FILTER (WHERE log = 'message')) AS DATE) AS first_message_day,
       CAST(timezone('UTC', max(ts)) AS DATE) AS last_seen_day,
       {_latest('gender')} AS gender, {_latest('age')} AS age, {_latest('os')} AS os
FROM {_ACTORS} a WHERE {_DAY} <= {_D} GROUP BY user_id
"""

FEED_ACTIONS_INGEST_SQL = f"""
SELECT {_DAY} AS event_date, timezone('UTC', ts) AS ts, user_id, post_id, {_ACTION} AS action, gender, age, country,
       city, os, source, exp_group, timezone('UTC', received_at) AS received_at
FROM feed_actions
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL AND {_ACTION} IN ('view', 'like')
"""

MESSAGE_ACTIONS_INGEST_SQL = f"""
SELECT {_DAY} AS event_date, timezone('UTC', ts) AS ts, user_id, recipient_id, gender, age, country, city, os,
       source, timezone('UTC', received_at) AS received_at
FROM message_actions WHERE ts IS NOT NULL AND user_id IS NOT NULL AND recipient_id IS NOT NULL
"""
