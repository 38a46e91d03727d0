"""Streaming jobs end where the batch jobs do, whatever the arrival order,
batch sizes, duplicates or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.sources import signups
from shiftbook.streaming import jobs as streams
from tests.helpers import rows_of


def _land(df, source_dir, name):
    """Write one more file into the landing folder (through a side folder, so
    the stream never sees a half-written file)."""
    side = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.parquet(os.path.join(side, "out"))
    part = [f for f in os.listdir(os.path.join(side, "out")) if f.endswith(".parquet")][0]
    os.link(os.path.join(side, "out", part), os.path.join(source_dir, f"{name}.parquet"))


def test_person_counters_survive_restarts_and_replays(spark, odd_dir, scratch):
    p = jobs._p(spark, odd_dir)
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(source)
    chunks = p.randomSplit([0.5, 0.3, 0.2], seed=11)
    result = None
    for i, chunk in enumerate(chunks):
        _land(chunk, source, f"chunk{i}")
        # each call is a fresh start of the query on the same state folder;
        # the update log is compacted after every second batch
        result = streams.stream_person_counters(spark, source, state, compact_every=2)
    replay = streams.stream_person_counters(spark, source, state, compact_every=1)
    assert os.path.isdir(os.path.join(state, "compacted"))
    want = rows_of(streams.person_counters(p).collect())
    assert rows_of(result.collect()) == want
    assert rows_of(replay.collect()) == want


def test_daily_active_with_late_rows(spark, odd_dir, scratch):
    p = jobs._p(spark, odd_dir)
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(source)
    recent = p.where(F.col("date") >= "2026-06-01")
    late = p.where((F.col("date") < "2026-06-01") | F.col("date").isNull())
    _land(recent, source, "a")
    streams.stream_daily_active(spark, source, state)
    _land(late, source, "b")
    got = streams.stream_daily_active(spark, source, state)
    want = (streams.daily_completers(p).groupBy("day")
            .agg(F.count(F.lit(1)).alias("volunteers"), F.sum("completions").alias("completions")))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_renamed_column_stops_a_stream(spark, odd_dir, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    p = jobs._p(spark, odd_dir)
    _land(p, source, "a")
    _land(p.withColumnRenamed("status", "state"), source, "b")
    with pytest.raises(ValueError, match="state"):
        streams.stream_person_counters(spark, source, os.path.join(scratch, "state"))


def test_state_lies_in_rocksdb(spark, small_dir, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    jobs.streaming_person_counters(spark, small_dir, state_dir=scratch)
    offsets = os.path.join(scratch, "checkpoint", "offsets", "0")
    with open(offsets) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(key, None) == before
