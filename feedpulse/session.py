"""Session helpers: building a session, pinning UTC and locating job outputs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "feedpulse.output.root"
TASK_INPUT_BYTES = 4 << 20
TASK_SHUFFLE_BYTES = 8 << 20
TASK_FILE_BYTES = 32 << 20


def build_session(master: str = "local[*]", app_name: str = "feedpulse", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for the jobs: UTC clock, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Days and clock labels are defined in UTC, so the jobs compute in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def fit_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Lets the number of tasks grow with the input, so that what one of them sorts or aggregates does not.

    Log rows take up to 50 times as much memory in an aggregate as in their files, so tasks also read less of these at once than
    Spark's 128 MB. Small shuffle partitions are still merged, and streams keep the session's own number, which their stored
    state depends on. A session that asks for smaller tasks keeps them.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes // TASK_INPUT_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, most in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_SHUFFLE_BYTES), ("spark.sql.files.maxPartitionBytes", TASK_FILE_BYTES)):
        spark.conf.set(name, min(size_of(spark.conf.get(name)), most))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables, outboxes and stream state.

    Taken from ``feedpulse.output.root`` when set, else a folder inside the
    cluster's checkpoint folder, else inside the SQL warehouse folder.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/feedpulse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/feedpulse"


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of one job output under :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs stay apart."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
