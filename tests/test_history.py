"""Changes between exports, on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from shiftbook.plans import history
from shiftbook.schemas import PARTICIPANTS, SHEET_ROWS

W1, W2, W3, W4 = date(2026, 7, 6), date(2026, 7, 13), date(2026, 7, 27), date(2026, 8, 3)


def _exports(spark):
    rows = [(W1, 1, "A"), (W1, 1, "A"), (W2, 1, "A"), (W3, 1, "B"), (W4, 1, "A"), (W4, 1, "B"), (W1, 2, None), (W2, 2, "C"), (W3, 2, "C")]
    return spark.createDataFrame([(*r, "Region 01") for r in rows], "exported_on date, vanid long, organizer string, region string")


def test_assignment_periods(spark):
    got = sorted(tuple(r) for r in history.assignment_history(_exports(spark)).collect())
    assert [r[:3] + r[4:] for r in got] == [(1, "A", W1, 2), (1, "A", W4, 1), (1, "B", W3, 2), (2, "C", W2, 2)]
    assert [r[3] for r in got] == [W3, None, None, W4]


def test_reassignments(spark):
    got = sorted(tuple(r) for r in history.organizer_reassignments(_exports(spark)).collect())
    assert got == [(W2, 2, W1, [], ["C"]), (W3, 1, W2, ["A"], ["B"]), (W4, 1, W3, ["B"], ["A", "B"]), (W4, 2, W3, ["C"], [])]


def _shifts(spark):
    """A sign-up table of 1 October and two sheet exports after it."""
    def stored(vanid, day, status):
        return (vanid, "Canvass", day, None, None, None, None, status, None, None, None)

    def sheet(morning, row, vanid, day, status):
        return (datetime(2026, 10, morning, 6), row, vanid, "Canvass", day, "", "", "", "", status, "", "", "")

    p = [stored(1, date(2026, 10, 2), "Confirmed"), stored(1, date(2026, 10, 2), None), stored(2, date(2026, 10, 2), "Scheduled"),
         stored(None, date(2026, 10, 2), "Scheduled")]
    rows = [sheet(3, 1, "1", "10/2/2026", "No Show"), sheet(3, 2, "1", "10/2/2026", "COMPLETED"), sheet(3, 2, "1", "10/2/2026", "COMPLETED"),
            sheet(4, 3, "1.0", "2026-10-02", "Completed "), sheet(3, 4, "2", "10/2/2026", "scheduled"), sheet(4, 5, "2", "10/2/2026", "Declined"),
            sheet(4, 6, "3", "10/9/2026", ""), sheet(4, 7, "#REF!", "10/9/2026", "Scheduled")]
    return spark.createDataFrame(p, PARTICIPANTS), spark.createDataFrame(rows, SHEET_ROWS)


def test_change_log(spark):
    got = {(r.exported_at.day, r.vanid, r.change, r.old_status, r.new_status) for r in history.signup_change_log(*_shifts(spark)).collect()}
    assert got == {(3, 1, "status", "Confirmed", "COMPLETED"), (4, 2, "status", "scheduled", "Declined"), (4, 3, "new", None, None)}


def test_confirmation_outcomes(spark):
    got = sorted(tuple(r) for r in history.confirmation_outcomes(*_shifts(spark), datetime(2026, 10, 1, 6, 30)).collect())
    assert got == [("confirmed", 1, 1, 0, 1.0), ("scheduled", 1, 0, 1, 0.0)]
