"""Sinks: day-partitioned tables, CSV exports and the notifier outbox.

Every sink replaces what an earlier run of the same job wrote for the same
keys, so reruns and retries never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTBOX_COLUMNS = ["kind", "key", "event_date", "text"]


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace a small result table as a whole."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column, as one file (for day-bounded reports)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_outbox(messages: DataFrame, path: str) -> None:
    """Emit notifier messages keyed by (kind, key); a rerun replaces its own entries.

    ``messages`` must carry ``kind``, ``key``, ``event_date`` and ``text``.
    """
    write_partitions(messages.select(*OUTBOX_COLUMNS), path, ["kind", "key"])


def outbox_rows(df: DataFrame, kind: str, key: F.Column, event_date: F.Column, text: F.Column) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                     event_date.cast("date").alias("event_date"), text.alias("text"))
