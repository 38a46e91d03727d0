"""The stored sign-ups: full exports, sheets merged into them, and who reads them."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.rules import EXPORT_PULLED_AT
from shiftbook.schemas import PARTICIPANT_COLUMNS, PARTICIPANTS
from shiftbook.sources import signups, snapshots
from shiftbook.sources import tables as T
from tests.helpers import rows_of

LATER = datetime(2026, 10, 8, 12)


@pytest.fixture()
def home(spark, scratch):
    spark.conf.set("spark.shiftbook.home", os.path.join(scratch, "home"))
    yield os.path.join(scratch, "home")
    spark.conf.unset("spark.shiftbook.home")


def _deliver(spark, tables_dir, into, change=lambda name, df: df):
    os.makedirs(into, exist_ok=True)
    for name in (T.PARTICIPANTS, T.ASSIGNMENTS, T.OVERRIDES, T.SHEET_ROWS):
        change(name, T.load_table(spark, tables_dir, name)).write.mode("overwrite").parquet(T.table_path(into, name))
    return into


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs}


def test_sheets_rewrite_only_their_days(spark, odd_dir, scratch):
    p = T.load_participants(spark, odd_dir)
    signups.take_in_export(spark, p, scratch, EXPORT_PULLED_AT)
    before = _files(scratch)
    day = p.where("date > '2026-01-01' and vanid is not null").agg(F.max("date")).first()[0]
    # A made-up sheet row for that day.
    row = (datetime(2026, 10, 3, 6), 1, "5", "Canvass", day.isoformat(), "9:00 AM", "Doe, Jo", "", "", "Scheduled", "Canvasser", "", "")
    signups.keep_sheets(spark.createDataFrame([row], T.schemas.SHEET_ROWS), scratch)
    assert signups.merge_sheets(spark, scratch) == {day}
    after = _files(scratch)
    assert all(after[f] == t for f, t in before.items())
    written = {f.split("stored_day=")[1].split("/")[0] for f in after.keys() - before.keys() if "stored_day=" in f}
    assert written == {day.isoformat()}
    assert signups.stored_signups(spark, scratch).count() == p.count() + 1


def test_loaded_assignments_are_read(spark, odd_dir, scratch, home):
    loaded = jobs.load_region_assignment(spark, odd_dir)
    assert set(jobs._a(spark, odd_dir).inputFiles()) == set(loaded.inputFiles())


def test_csv_export_comes_back_unchanged(spark, odd_dir, scratch):
    # Made-up texts that are hard to write as CSV.
    odd = ["a,b", '"q"', '"', "\\", '\\"x', "l1\nl2", "l1\r\nl2", "\r", "  both  ", "", None, "é😀", "NULL", "a\\", '""', "\n"]
    rows = [(i, t, None, t, t, "", None, t, t, None, None) for i, t in enumerate(odd)] * 2
    df = T.load_participants(spark, odd_dir).unionByName(spark.createDataFrame(rows, PARTICIPANTS))
    for i, columns in enumerate([PARTICIPANT_COLUMNS, PARTICIPANT_COLUMNS[::-1]]):
        path = f"{scratch}/{i}"
        df.select(columns).repartition(1 + 2 * i).write.options(**snapshots.CSV_EXPORT_OPTIONS).csv(path)
        assert rows_of(T.read_csv(spark, path, PARTICIPANTS).collect()) == rows_of(df.collect())


def test_csv_with_other_columns_is_an_error(spark, odd_dir, scratch):
    df = T.load_participants(spark, odd_dir)
    df.withColumnRenamed("status", "state").write.options(**snapshots.CSV_EXPORT_OPTIONS).csv(scratch + "/renamed")
    with pytest.raises(ValueError, match="status"):
        T.read_csv(spark, scratch + "/renamed", PARTICIPANTS)
    for i, columns in enumerate([PARTICIPANT_COLUMNS, PARTICIPANT_COLUMNS[::-1]]):  # two files that differ in their header
        df.select(columns).coalesce(1).write.mode("append").options(**snapshots.CSV_EXPORT_OPTIONS).csv(scratch + "/mixed")
    with pytest.raises(Exception):
        T.read_csv(spark, scratch + "/mixed", PARTICIPANTS).collect()


def test_catalog_tables_and_published_view(spark, odd_dir, scratch):
    for name in (T.PARTICIPANTS, T.ASSIGNMENTS, T.OVERRIDES, T.SHEET_ROWS):
        T.publish(spark, f"default.{name}", T.table_path(odd_dir, name))
    assert rows_of(jobs.activity_tier(spark, "catalog:default").collect()) == rows_of(jobs.activity_tier(spark, odd_dir).collect())
    for n in (1, 2):
        T.publish(spark, "default.shown", snapshots.replace_table(spark.range(n), scratch + "/shown"))
        assert spark.table("default.shown").count() == n


def test_csv_export_is_small_files_in_order(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "CSV_FILE_ROWS", 2000)
    b = jobs.engagement_book(spark, odd_dir)
    path = jobs.book.export_book(b, scratch)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert all(f.endswith(".csv.gz") for f in files) and len(files) >= b.count() / 2000
    days = [r.date for f in files for r in jobs.book_from_csv(spark, os.path.join(path, f)).select("date").collect()]
    assert days == sorted(days, key=lambda d: (d is None, d or LATER.date()))
    assert rows_of(jobs.book_from_csv(spark, path).collect()) == rows_of(b.collect())


def test_changed_rows_show_name_parts_and_links_as_stored(spark, odd_dir):
    row = jobs.engagement_book(spark, odd_dir).where("vanid is not null and name is not null").first()
    before = spark.createDataFrame([row] * 2, jobs.engagement_book(spark, odd_dir).schema)
    after = before.withColumns({"last_name": F.lit("made up"), "myc_url": F.lit(None).cast("string")})  # as another program might store them
    changed = jobs.refresh.changed_rows(before, after, before.select("vanid").distinct()).collect()
    assert rows_of(changed) == rows_of([(*row, 2, 0), (*after.first(), 0, 2)])
    plan = jobs.refresh.changed_rows(before, before, before.select("vanid").distinct())._jdf.queryExecution().optimizedPlan().toString()
    assert "myc_url" not in next(line for line in plan.splitlines() if "Aggregate [vanid" in line).split("], [")[0]
