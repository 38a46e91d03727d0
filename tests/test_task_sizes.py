"""Tasks grow in number with the tables, not in size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftbook import session
from shiftbook.operators.ranking import numbered
from shiftbook.schemas import PARTICIPANTS
from shiftbook.session import SCAN_BYTES, SHUFFLE_BYTES, TASK_BYTES, size_tasks
from shiftbook.sources import tables as T

SCAN, SHUFFLE = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture()
def settings(spark):
    before = {k: spark.conf.get(k, None) for k in (SCAN, SHUFFLE, TASK)}
    yield spark.conf
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize(("given", "kept"), [("128m", False), ("1g", False), (str(SCAN_BYTES), True), ("64KB", True)])
def test_large_tables_get_more_tasks(spark, settings, given, kept):
    settings.set(SCAN, given)
    size_tasks(spark, 5000 * SHUFFLE_BYTES)
    assert settings.get(SCAN) == (given if kept else str(SCAN_BYTES))
    assert settings.get(SHUFFLE) == "5000"
    size_tasks(spark, SHUFFLE_BYTES)
    assert settings.get(SHUFFLE) == "5000"


@pytest.mark.parametrize(("given", "kept"), [("64MB", False), ("1g", False), (str(TASK_BYTES), True), ("16k", True)])
def test_small_partitions_are_not_put_into_large_tasks(spark, settings, given, kept):
    settings.set(TASK, given)
    size_tasks(spark, 1)
    assert settings.get(TASK) == (given if kept else str(TASK_BYTES))


def test_grouping_more_rows_takes_more_tasks(spark, settings, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 20)
    settings.set(SHUFFLE, "64")
    settings.set(TASK, "64MB")
    size_tasks(spark, 1)
    # Made-up ids and texts; the hashes hardly compress, so some 14 MB are shuffled.
    rows = spark.range(400_000).select(F.xxhash64("id").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    tasks = rows.groupBy("id").agg(F.max("text").alias("text")).select(F.spark_partition_id().alias("task"), F.length("text").alias("n"))
    assert len(tasks.groupBy("task").agg(F.max("n")).collect()) > 8  # a count would leave out the texts


def test_reading_a_table_sizes_tasks(spark, settings, scratch):
    settings.set(SCAN, "128m")
    spark.createDataFrame([], PARTICIPANTS).write.parquet(T.table_path(scratch, T.PARTICIPANTS))
    T.load_participants(spark, scratch)
    assert settings.get(SCAN) == str(SCAN_BYTES)


def test_numbering_gets_more_tasks_for_large_tables(spark, settings):
    settings.set(SHUFFLE, "40")
    got = numbered(spark.range(1000), [], [F.col("id")], "n")
    assert got.select(F.spark_partition_id()).distinct().count() > 20
    assert got.where("n <> id + 1").count() == 0
