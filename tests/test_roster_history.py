"""The kept rosters, against separate rosters of each morning."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from shiftbook.operators.skew import skew_safe_join
from shiftbook.plans import roster_history
from shiftbook.sources import tables as T

LINE = ["vanid", "proper_organizer", "curr_status", "sched_bool"]


def _copy(spark, source: str, target: str, until: datetime) -> str:
    """The tables as they were delivered by ``until``."""
    for name in (T.PARTICIPANTS, T.ASSIGNMENTS, T.OVERRIDES):
        os.makedirs(target, exist_ok=True)
        os.symlink(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    T.load_sheet_rows(spark, source).where(F.col("exported_at") < F.lit(until)).write.parquet(f"{target}/{T.SHEET_ROWS}.parquet")
    return target


def test_periods_of_a_line(spark, scratch):
    """A gap, a changed tier and a NULL flag that stays, on made-up rosters."""
    first = date(2026, 10, 1)
    mornings = [[(1, "A", "active", None)], [(1, "A", "active", None), (2, "A", None, None)], [(2, "A", "active", "True")], [(1, "A", "active", None)]]
    for i, rows in enumerate(mornings):
        roster = spark.createDataFrame(rows, "vanid long, proper_organizer string, curr_status string, sched_bool string")
        assert roster_history.add_morning(roster, scratch, first + timedelta(days=i))
        assert not roster_history.add_morning(roster.limit(0), scratch, first)
    got = {(r.vanid, r.valid_from.day, r.valid_to and r.valid_to.day, r.curr_status) for r in roster_history.read_history(spark, scratch).collect()}
    assert got == {(1, 1, 3, "active"), (1, 4, None, "active"), (2, 2, 3, None), (2, 3, 4, "active")}


def test_only_signups_in_sheets_are_joined(spark, odd_dir, monkeypatch):
    joined = []
    monkeypatch.setattr(roster_history, "skew_safe_join", lambda big, *rest: joined.append(big) or skew_safe_join(big, *rest))
    p = T.load_participants(spark, odd_dir)
    raw = T.load_sheet_rows(spark, odd_dir).limit(5)
    roster_history._known_signups(p, raw, [datetime(2027, 1, 1, 10)])
    assert joined[0].count() < p.count() / 2
