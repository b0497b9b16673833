"""Structured Streaming: closed quarter-hour buckets of both logs, and alerts on them.

A row is late when it arrived more than ``lateness`` after its bucket's end; late rows do not count. A bucket closes
once any row has arrived after that deadline.

Each micro-batch is reduced by Spark's own aggregates, for exact counts to one row per bucket and user, for approximate
ones to one sketch per bucket, and merged into the partial results of the batch before. So no row is judged by what else its
batch holds: if a file brings on-time rows of a bucket that has already closed, as when one log lags behind the other, the
bucket's totals are written anew and the newer ones hold.

Partial results are kept in two slots that take turns, each replaced by every second batch. A replayed batch reads the other
slot and rewrites its own, so a stop and restart neither loses nor repeats anything. A batch hands on only buckets that
are open or closed less than ``KEEP`` ago, by the arrivals of the slower log; later corrections are ignored. So what a
batch reads and stores depends on this delay, not on how long the stream has run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_seconds, is_like, is_view
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.sinks import outbox_rows

BUCKET_SECONDS = 900
LATENESS_SECONDS = 600
METRICS = ["users_feed", "views", "likes", "users_messenger", "messages"]

OUTPUT_SCHEMA = ("bucket timestamp, users_feed bigint, views bigint, likes bigint, users_messenger bigint, "
                 "messages bigint")
EXACT_PARTS = "bucket timestamp, m int, uid bigint, v bigint, l bigint, n bigint, changed bigint, slot int"
SKETCH_PARTS = "bucket timestamp, v bigint, l bigint, n bigint, feed binary, senders binary, changed bigint, slot int"
PROGRESS_SCHEMA = ("batch_id bigint, feed timestamp, messages timestamp, first_closed timestamp, last_closed timestamp, "
                   "kept_from timestamp, slot int")
KEEP = dt.timedelta(days=1)
FILES_PER_BATCH = 1000
SKETCH_BITS = 14


def read_log_stream(spark: SparkSession, path: str, schema, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """A file stream of Parquet files under a declared schema (files are taken in arrival order)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def tagged_stream(feed: DataFrame, messages: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Both logs as one stream: ``uid`` is the feed actor (``m`` = 0) or the sender (``m`` = 1)."""
    f = feed.select(floor_seconds("ts", seconds).alias("bucket"), "received_at", F.col("user_id").alias("uid"),
                    is_view().cast("int").alias("v"), is_like().cast("int").alias("l"), F.lit(0).alias("m"))
    m = messages.select(floor_seconds("ts", seconds).alias("bucket"), "received_at", F.col("user_id").alias("uid"),
                        F.lit(0).alias("v"), F.lit(0).alias("l"), F.lit(1).alias("m"))
    return f.unionByName(m)


def _sums(count: F.Column) -> list[F.Column]:
    return [F.sum("v").alias("v"), F.sum("l").alias("l"), count.cast("bigint").alias("n")]


def reduce_batch(rows: DataFrame, approx: bool) -> DataFrame:
    """On-time rows of one micro-batch as partial results."""
    if not approx:
        return rows.groupBy("bucket", "m", "uid").agg(*_sums(F.count(F.lit(1))))
    return rows.groupBy("bucket").agg(
        *_sums(F.sum("m")), F.hll_sketch_agg(F.when(F.col("m") == 0, F.col("uid")), SKETCH_BITS).alias("feed"),
        F.hll_sketch_agg(F.when(F.col("m") == 1, F.col("uid")), SKETCH_BITS).alias("senders"))


def merge_parts(parts: DataFrame, approx: bool) -> DataFrame:
    """Partial results of several batches as one; ``changed`` becomes the latest batch that added to them."""
    changed = F.max("changed").alias("changed")
    if not approx:
        return parts.groupBy("bucket", "m", "uid").agg(*_sums(F.sum("n")), changed)
    return parts.groupBy("bucket").agg(*_sums(F.sum("n")), F.hll_union_agg("feed").alias("feed"),
                                       F.hll_union_agg("senders").alias("senders"), changed)


def totals(parts: DataFrame, approx: bool) -> DataFrame:
    """The five metrics per bucket from merged partial results, and the latest batch that changed them."""
    changed = F.max("changed").alias("changed")
    if approx:
        return parts.select("bucket", F.hll_sketch_estimate("feed").alias("users_feed"), F.col("v").alias("views"), F.col("l").alias("likes"),
                            F.hll_sketch_estimate("senders").alias("users_messenger"), F.col("n").alias("messages"), "changed")
    sent = F.col("m") == 1
    return parts.groupBy("bucket").agg(
        F.count_if(~sent).alias("users_feed"), F.sum("v").alias("views"), F.sum("l").alias("likes"),
        F.count_if(sent).alias("users_messenger"), F.coalesce(F.sum(F.when(sent, F.col("n"))), F.lit(0)).alias("messages"), changed)


def _write_part(df: DataFrame, part: int, path: str, name: str = "batch_id") -> None:
    (df.withColumn(name, F.lit(part).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path))


def closed_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per closed bucket with its newest totals."""
    stored = spark.read.schema(OUTPUT_SCHEMA + ", batch_id bigint").parquet(path)
    newest = stored.groupBy("bucket").agg(F.max_by(F.struct(*METRICS), "batch_id").alias("t"))
    return newest.select("bucket", "t.*")


@dataclass(frozen=True)
class Progress:
    """How far the stream has come: newest arrival per log, first and last closed bucket with rows, and the oldest bucket kept."""

    batch_id: int = -1
    feed: dt.datetime | None = None
    messages: dt.datetime | None = None
    first_closed: dt.datetime | None = None
    last_closed: dt.datetime | None = None
    kept_from: dt.datetime | None = None

    @property
    def newest(self) -> dt.datetime | None:
        return max((t for t in (self.feed, self.messages) if t is not None), default=None)


def read_progress(spark: SparkSession, root: str, batch_id: int) -> Progress:
    """What the given batch has stored; a stream's first batch starts from nothing."""
    if not path_exists(spark, f"{root}/progress"):
        return Progress()
    row = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/progress").where(
        (F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).drop("slot").first()
    return Progress(*row) if row else Progress()


def kept_parts(spark: SparkSession, root: str, approx: bool, batch_id: int, kept_from: dt.datetime | None) -> DataFrame:
    """The partial results that a batch has handed on, from the given bucket."""
    schema = SKETCH_PARTS if approx else EXACT_PARTS
    parts = spark.read.schema(schema).parquet(f"{root}/parts").where(F.col("slot") == batch_id % 2).drop("slot")
    return parts if kept_from is None else parts.where(F.col("bucket") >= F.lit(kept_from))


def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def close_buckets(root: str, approx: bool = False, seconds: int = BUCKET_SECONDS, lateness: int = LATENESS_SECONDS,
                  keep: dt.timedelta = KEEP, history: int = 16):
    """A batch function that merges the batch into the partial results and writes the totals of the buckets it closes or corrects.

    The last ``history`` buckets before the last closed one are kept however old they are. The function returns the progress before and
    after the batch.
    """
    wait = dt.timedelta(seconds=seconds + lateness)

    def process(batch: DataFrame, batch_id: int) -> tuple[Progress, Progress]:
        spark = batch.sparkSession
        before = read_progress(spark, root, batch_id - 1)
        arrived = batch.agg(*[F.max(F.when(F.col("m") == m, F.col("received_at"))) for m in (0, 1)]).first()
        now = Progress(batch_id, _latest(before.feed, arrived[0]), _latest(before.messages, arrived[1]))
        on_time = batch.where(F.col("received_at") <= F.col("bucket") + F.lit(wait))
        if before.kept_from is not None:
            on_time = on_time.where(F.col("bucket") >= F.lit(before.kept_from))
        merged = reduce_batch(on_time, approx).withColumn("changed", F.lit(batch_id).cast("bigint"))
        if before.batch_id >= 0:
            merged = merge_parts(merged.unionByName(kept_parts(spark, root, approx, batch_id - 1, before.kept_from)), approx)
        _write_part(merged, batch_id % 2, f"{root}/parts", "slot")
        first = last = None
        if now.newest is not None:
            closed = F.col("bucket") < F.lit(now.newest - wait)
            if before.newest is not None:
                closed &= (F.col("bucket") >= F.lit(before.newest - wait)) | (F.col("changed") == batch_id)
            found = totals(kept_parts(spark, root, approx, batch_id, before.kept_from), approx).where(closed)
            _write_part(found.select("bucket", *METRICS), batch_id, f"{root}/buckets")
            first, last = spark.read.schema(OUTPUT_SCHEMA + ", batch_id bigint").parquet(f"{root}/buckets").where(
                F.col("batch_id") == batch_id).agg(F.min("bucket"), F.max("bucket")).first()
        first, last = min((t for t in (before.first_closed, first) if t), default=None), _latest(before.last_closed, last)
        kept_from = before.kept_from
        if last and now.feed and now.messages:
            recent = min(min(now.feed, now.messages) - keep, last - dt.timedelta(seconds=seconds * history))
            kept_from = _latest(kept_from, recent)
        now = Progress(batch_id, now.feed, now.messages, first, last, kept_from)
        _write_part(spark.createDataFrame([(*astuple(now), 0)], PROGRESS_SCHEMA).drop("slot").coalesce(1), batch_id % 2, f"{root}/progress", "slot")
        return before, now
    return process


def _for_each_batch(process):
    return lambda batch, batch_id: (process(batch, batch_id), None)[1]


def _run(spark: SparkSession, feed_path: str, message_path: str, root: str, process, max_files: int | None) -> None:
    feed = read_log_stream(spark, feed_path, FEED_SCHEMA, max_files)
    messages = read_log_stream(spark, message_path, MESSAGE_SCHEMA, max_files)
    query = (tagged_stream(feed, messages).writeStream.foreachBatch(_for_each_batch(process))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def run_bucket_stream(spark: SparkSession, feed_path: str, message_path: str, root: str, approx: bool = False,
                      max_files: int | None = FILES_PER_BATCH, keep: dt.timedelta = KEEP) -> DataFrame:
    """Runs the bucket stream over all available files and returns the closed buckets, each once."""
    _run(spark, feed_path, message_path, root, close_buckets(root, approx, keep=keep), max_files)
    if not path_exists(spark, f"{root}/buckets"):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return closed_totals(spark, f"{root}/buckets")


# ------------------------------------------------------------------- alerts

ALERT_SCHEMA = "metric string, bucket timestamp, value double, low double, up double"


def _judge_batch(root: str, a: float, n: int, seconds: int, keep: dt.timedelta):
    from feedpulse.plans.monitoring import iqr_bands, outside

    close = close_buckets(root, seconds=seconds, keep=keep, history=n + 3)

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, now = close(batch, batch_id)
        judged = before.last_closed
        if now.last_closed == judged:
            return
        step = F.make_dt_interval(secs=F.lit(seconds))
        lo = max(now.first_closed, (judged or now.first_closed) - dt.timedelta(seconds=seconds * (n + 2)))
        grid = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(now.last_closed), step)).alias("bucket"))
        recent = totals(kept_parts(spark, root, False, batch_id, lo), False).where(F.col("bucket") <= F.lit(now.last_closed)).drop("changed")
        wide = grid.join(recent, "bucket", "left").fillna(0, subset=METRICS)
        long = wide.select("bucket", *[F.col(m).cast("double").alias(m) for m in METRICS]).unpivot(
            "bucket", METRICS, "metric", "value")
        bands = iqr_bands(long, ["metric"], a, n, centred=False)
        cond = F.lit(True) if judged is None else F.col("bucket") > F.lit(judged)
        alerts = (bands.where(cond & outside(F.col("value"), F.col("low"), F.col("up")))
                  .select("metric", "bucket", "value", "low", "up"))
        _write_part(alerts, batch_id, f"{root}/alerts")
        written = spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(f"{root}/alerts").where(F.col("batch_id") == batch_id)
        text = F.format_string("%s at %s UTC is %.4g, outside %.4g to %.4g", "metric", F.date_format("bucket", "yyyy-MM-dd HH:mm"), "value", "low", "up")
        key = F.concat("metric", F.lit("@"), F.date_format("bucket", "yyyy-MM-dd'T'HHmm"))
        _write_part(outbox_rows(written, "stream_alert", key, F.to_date("bucket"), text), batch_id, f"{root}/outbox")
    return judge


def run_alert_stream(spark: SparkSession, feed_path: str, message_path: str, root: str, a: float = 4.0,
                     n: int = 5, max_files: int | None = FILES_PER_BATCH, keep: dt.timedelta = KEEP) -> DataFrame:
    """Closed buckets judged as they close; returns every alert emitted so far. Each also has one entry in ``root``/outbox."""
    _run(spark, feed_path, message_path, root, _judge_batch(root, a, n, BUCKET_SECONDS, keep), max_files)
    if not path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(f"{root}/alerts").drop("batch_id")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream path for a table: its folder, or a pattern matching exactly one stored file."""
    if is_directory(spark, path):
        return path
    head, _, name = path.rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"
