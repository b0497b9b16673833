"""Readers that enforce the declared schemas.

A reader first compares the files' own schema (footer metadata only, no
data scan) with the declared one and fails on any difference in column
names or types; it then reads with the declared schema so Spark never
infers types.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.session import fit_tasks, pin_utc, table_path
from feedpulse.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when input files do not carry the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: files have columns {_shape(found)}, declared {_shape(declared)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet files under a declared schema, failing on a mismatch."""
    check_schema(spark.read.parquet(path).schema, schema, what)
    return spark.read.schema(schema).parquet(path)


def _footer_schema(uri: str) -> T.StructType:
    """The schema of one Parquet file, from its footer; as Spark wrote it, where it did."""
    source, path = fs.FileSystem.from_uri(uri)
    with source.open_input_file(path) as file:
        footer = pq.read_metadata(file)
    written = (footer.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")
    return T.StructType.fromJson(json.loads(written)) if written else from_arrow_schema(footer.schema.to_arrow_schema())


def check_every_file(spark: SparkSession, path: str, schema: T.StructType, what: str) -> None:
    """Fail, naming a file, unless every file of a table has the declared columns and types.

    Reading under a declared schema would turn columns that a file lacks into NULLs. The footers are read by a
    distributed job, so the check takes as long as one footer for each task slot's share of the files.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) < 2:
        return
    declared = str(_shape(schema))

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [str(_shape(_footer_schema(unquote(file)))) for file in batch["file"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(found)], ["file", "shape"])

    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(
        min(len(files), 4 * spark.sparkContext.defaultParallelism))
    bad = listed.mapInArrow(shapes, "file string, shape string").where(F.col("shape") != declared).orderBy("file").first()
    if bad:
        raise SchemaMismatch(f"{what}: file {bad['file']} has columns {bad['shape']}, declared {declared}")


def read_table(spark: SparkSession, data_dir: str, name: str, every_file: bool = False) -> DataFrame:
    """Read one of the known tables from ``data_dir`` under its declared schema.

    Jobs that load data check every file; reports trust the first one.
    """
    if every_file:
        check_every_file(spark, table_path(data_dir, name), SCHEMAS[name], name)
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name], name)


def read_feed(spark: SparkSession, data_dir: str, every_file: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions", every_file)


def read_messages(spark: SparkSession, data_dir: str, every_file: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "message_actions", every_file)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")


def read_day_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_marks")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files; 0 without the table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getContentSummary(folder).getLength() if store.exists(folder) else 0


def finished_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Dates D of the completely written tables ``path``/through=D."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath() for status in store.listStatus(folder)] if store.exists(folder) else []
    return [dt.date.fromisoformat(name.getName().removeprefix("through=")) for name in names
            if store.exists(jvm.org.apache.hadoop.fs.Path(name, "_SUCCESS"))]


@dataclass
class Logs:
    """The tables of one data folder, read lazily under their declared schemas."""

    spark: SparkSession
    data_dir: str
    every_file: bool = False

    def __post_init__(self) -> None:
        pin_utc(self.spark)
        fit_tasks(self.spark, sum(stored_bytes(self.spark, table_path(self.data_dir, name)) for name in ("feed_actions", "message_actions")))

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, self.every_file)

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.data_dir, self.every_file)

    @property
    def experiments(self) -> DataFrame:
        return read_experiments(self.spark, self.data_dir)

    @property
    def day_marks(self) -> DataFrame:
        return read_day_marks(self.spark, self.data_dir)
