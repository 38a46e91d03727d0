"""Readers, snapshots, exports and the sheet parser."""

from __future__ import annotations

import os

from shiftbook import jobs
from shiftbook.functions import columns as C
from shiftbook.schemas import BOOK_COLUMNS
from shiftbook.sources import snapshots
from tests.helpers import rows_of


def test_replace_table_keeps_versions_and_reads_newest(spark, scratch):
    root = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    snapshots.replace_table(first, root)
    snapshots.replace_table(second, root)
    assert sorted(r.x for r in snapshots.read_current(spark, root).collect()) == [2, 3]
    assert len(snapshots.list_versions(spark, root)) == 2


def test_export_round_trip_keeps_blanks_and_order(spark, small_dir, scratch):
    book = jobs.engagement_book(spark, small_dir)
    written = jobs.export_engagement_table(spark, small_dir, out_root=scratch)
    assert written.columns == BOOK_COLUMNS
    assert rows_of(written.collect()) == rows_of(book.collect())
    dates = [r.date for r in written.collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated) and all(d is None for d in dates[len(dated):])
    assert any(r.first_name and r.first_name.startswith(" ") for r in written.collect())


def test_load_region_assignment_twice_gives_same_table(spark, small_dir, scratch):
    a = jobs.load_region_assignment(spark, small_dir, out_root=scratch)
    b = jobs.load_region_assignment(spark, small_dir, out_root=scratch)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_sheet_cell_parsers(spark):
    # Made-up sheet cells, good and bad.
    cells = [("1/5/2026", "9:05 AM", " 123.0 "), ("2026-02-30", "12:00 PM", "#REF!"), ("13/45/2026", "12:30 AM", ""),
             ("2026-10-01", "18:30", "77"), ("TBD", "7:00", "12a"), ("02/29/2024", "13:00 PM", "5.0")]
    df = spark.createDataFrame(cells, "d string, t string, v string")
    got = df.select(C.parse_sheet_day(C.blank_to_null(df.d)).cast("string").alias("d"),
                    C.parse_sheet_time(df.t).alias("t"),
                    C.sheet_vanid_ok(C.blank_to_null(df.v)).alias("ok"),
                    C.sheet_vanid(C.blank_to_null(df.v)).alias("v")).collect()
    assert [tuple(r) for r in got] == [
        ("2026-01-05", "09:05", True, 123), (None, "12:00", False, None), (None, "00:30", False, None),
        ("2026-10-01", "18:30", True, 77), (None, "07:00", False, None), ("2024-02-29", None, True, 5)]


def test_csv_inputs_read_like_parquet(spark, odd_dir, scratch):
    from shiftbook.sources import tables as T
    for name in (T.PARTICIPANTS, T.ASSIGNMENTS, T.OVERRIDES):
        df = T.load_table(spark, odd_dir, name)
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""')
         .csv(os.path.join(scratch, f"{name}.csv")))
        back = T.load_table(spark, scratch, name, fmt="csv")
        assert rows_of(back.collect()) == rows_of(df.collect())
