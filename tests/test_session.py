"""Work per task stays the same for logs of any size."""

from feedpulse.session import TASK_FILE_BYTES, TASK_INPUT_BYTES, fit_tasks
from feedpulse.sources import tables

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffle_partitions_grow_with_the_logs(spark, monkeypatch):
    own = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(tables, "stored_bytes", lambda spark, path: 50 * TASK_INPUT_BYTES)
    tables.Logs(spark, "unused")
    assert spark.conf.get(PARTITIONS) == "100" and spark.conf.get("spark.sql.shuffle.partitions") == own
    fit_tasks(spark, 0)
    assert spark.conf.get(PARTITIONS) == own


def test_tasks_read_less_than_a_whole_large_file(spark, tmp_path):
    """The file has room for 8 tasks of Spark's own size at most; only the splits are counted."""
    with open(tmp_path / "lines.txt", "wb") as file:
        file.truncate(1 << 30)
    fit_tasks(spark, 0)
    assert spark.read.text(str(tmp_path / "lines.txt")).rdd.getNumPartitions() >= (1 << 30) // TASK_FILE_BYTES


def test_a_session_keeps_its_own_smaller_tasks(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    earlier = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "2m")
    fit_tasks(spark, 0)
    found = [spark.conf.get(name) for name in names]
    for name, value in zip(names, earlier):
        spark.conf.set(name, value)
    assert found == [str(2 << 20)] * 2


def test_stored_bytes_of_files_folders_and_missing_tables(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    for name in ("one", "folder/two", "folder/three"):
        (tmp_path / name).write_bytes(b"12345")
    assert [tables.stored_bytes(spark, str(tmp_path / name)) for name in ("one", "folder", "none")] == [5, 10, 0]
