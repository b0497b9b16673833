"""What the corpus operations share: reading documents, partition counts and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame cut from its lineage, kept in the folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = frame.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Marks a checkpointed or otherwise cheap frame for broadcast if its row count is small, else leaves it to a shuffle."""
    return F.broadcast(frame) if frame.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS else frame
