"""Hand-worked expectations on a 20-row sign-up list.

Every row is made up for the test.  The clock is 2024-03-01 09:00 (a leap
year): the 14-day window runs 02-17..03-01 and the 30-day window 02-01..03-01.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators import features, tiers
from shiftbook.schemas import ASSIGNMENTS, OVERRIDES, PARTICIPANTS

AS_OF = datetime(2024, 3, 1, 9, 0, 0)

# vanid, event, date, time, name, status, role, recruited_by
SIGNUPS = [
    (1, "Canvass", "2024-02-17", "10:00", "Ash, Ada", "Completed", "Canvasser", "Org A"),
    (1, "Phonebank", "2024-03-01", "08:00", "Ash, Ada", "Completed", "Phonebanker", "Org B"),
    (1, "Canvass", "2024-03-05", "10:00", "Ash, Ada", "Scheduled", "Canvasser", None),
    (2, "Canvass", "2024-02-01", "10:00", "Birch, Bo", "Completed", "Canvasser", "Org B"),
    (2, "Canvass", "2024-02-20", "10:00", "Birch, Bo", "Completed", "Canvasser", "Org B"),
    (2, "Phonebank", "2024-02-20", "18:00", "Birch, Bo", "No Show", "Phonebanker", "Org A"),
    (3, "Cancelled Canvass", "2024-02-25", "10:00", "Cedar", "Completed", "Canvasser", "Org A"),
    (3, "Canvass", "2024-03-01", "18:00", "Cedar", "Scheduled", "Canvasser", None),
    (4, "Canvass", "2024-02-02", "10:00", "Dale, Di, Jr", "Completed", "Canvasser", None),
    (4, "Canvass", "2024-02-16", "10:00", "Dale, Di, Jr", "Completed", "Canvasser", None),
    (5, "Canvass", "2024-02-10", "10:00", "Elm, Ed", "Declined", "Canvasser", "Org A"),
    (5, "Texting", "2024-02-12", "10:00", "Elm, Ed", "Declined", "Textbanker", "Org B"),
    (5, "Texting", "2024-02-13", "10:00", "Elm, Ed", "No Show", "Textbanker", None),
    (6, "Canvass", "2024-02-28", "10:00", "Fir, Flo", "Completed", "Canvasser", None),
    (7, "Canvass", "2024-01-31", "10:00", None, "Completed", "Canvasser", None),
    (7, "*CANCELLED Rally", "2024-03-09", "10:00", None, "Scheduled", "Canvasser", None),
    (8, "Phonebank 11:15", "2024-02-27", "11:15", "Holly, Hal", "Completed", "Phonebanker", None),
    (8, "Canvass", "2024-02-28", "10:00", "Holly, Hal", "Completed", None, None),
    (9, "Canvass", "2024-02-10", "10:00", "Ivy, Io", "Completed", "Canvasser", "Org A"),
    (9, "Phonebank", "2024-02-10", "10:00", "Ivy, Io", "Cancelled", "Phonebanker", "Org C"),
]
ASSIGNED = [(1, "Org A"), (2, "Org C"), (6, "Org A"), (6, "Org B"), (9, None), (99, "Org A")]
OVERRIDE_PAIRS = [("Org A", "Org B")]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(v, e, date.fromisoformat(d), t, n, None, None, s, r, rb, None) for v, e, d, t, n, s, r, rb in SIGNUPS]
    p = spark.createDataFrame(rows, PARTICIPANTS)
    a = spark.createDataFrame([(v, o, "Region 01") for v, o in ASSIGNED], ASSIGNMENTS)
    o = spark.createDataFrame(OVERRIDE_PAIRS, OVERRIDES)
    return p, a, o


# vanid, rows, last_name, first_name, last_recruit, sched_bool, cnt_comp_tot, cnt_flake, proper_organizer, tier
COMPAT = [
    (1, 3, "Ash", " Ada", "Org B", "True", 2, None, "Org B", "super_active"),
    (2, 3, "Birch", " Bo", "Org A", "False", 2, 1, "Org C", "active"),
    (3, 2, "Cedar", "Cedar", "Org A", "False", 1, None, "Org A", "almost_active"),
    (4, 2, "Dale", " Di, Jr", None, "False", 2, None, "Not Assigned", "drop_off"),
    (5, 1, "Elm", " Ed", "Org A", None, None, 2, "Org A", "drop_off"),
    (6, 1, "Fir", " Flo", None, "False", 1, None, "Org A", "super_active"),
    (6, 1, "Fir", " Flo", None, "False", 1, None, "Org B", "super_active"),
    (7, 1, None, None, None, "True", 0, None, "Not Assigned", "drop_off"),
    (9, 2, "Ivy", " Io", "Org C", "False", 1, None, "Org C", "drop_off"),
]


def _per_person(b):
    keys = ["vanid", "last_name", "first_name", "last_recruit", "sched_bool", "cnt_comp_tot", "cnt_flake",
            "proper_organizer", "curr_status"]
    out = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).collect()
    return sorted((r.vanid, r.rows, r.last_name, r.first_name, r.last_recruit, r.sched_bool, r.cnt_comp_tot,
                   r.cnt_flake, r.proper_organizer, r.curr_status) for r in out)


# vanid, date, cnt_comp_14, cnt_comp_30 on the book's rows
ROLLING = {
    (1, "2024-02-17"): (1, 1), (1, "2024-03-01"): (2, 2), (1, "2024-03-05"): (None, None),
    (2, "2024-02-01"): (1, 1), (2, "2024-02-20"): (1, 2), (3, "2024-02-25"): (1, 1),
    (3, "2024-03-01"): (None, None), (4, "2024-02-02"): (1, 1), (4, "2024-02-16"): (1, 2),
    (5, "2024-02-10"): (None, None), (6, "2024-02-28"): (1, 1), (7, "2024-01-31"): (1, 1),
    (9, "2024-02-10"): (1, 1),
}


def test_latest_event_and_recruiters(tables):
    p, _, _ = tables
    ev = {r.vanid: (r.last_date.isoformat(), r.last_event) for r in features.latest_event(p).collect()}
    assert ev == {1: ("2024-03-01", "Phonebank"), 2: ("2024-02-20", "Canvass"), 4: ("2024-02-16", "Canvass"),
                  6: ("2024-02-28", "Canvass"), 7: ("2024-01-31", "Canvass"), 8: ("2024-02-28", "Canvass"),
                  9: ("2024-02-10", "Canvass")}
    rec = {r.vanid: r.last_recruit for r in features.latest_recruiter(p).collect()}
    assert rec == {1: "Org B", 2: "Org A", 3: "Org A", 5: "Org B", 9: "Org C"}
    field = {r.vanid: r.last_recruit for r in features.latest_field_recruiter(p).collect()}
    assert field[5] == "Org A"


def test_activity_tiers_on_fixture(tables):
    p, a, _ = tables
    compat = {r.vanid: r.curr_status for r in tiers.activity_tier(p, a, AS_OF).collect()}
    assert compat == {1: "super_active", 2: "active", 3: "almost_active", 4: "drop_off", 5: "drop_off",
                      6: "super_active", 7: "drop_off", 9: "drop_off"}
    documented = {r.vanid: r.curr_status for r in tiers.activity_tier_documented(p, AS_OF).collect()}
    assert documented[4] == "active" and documented[6] == "almost_active" and documented[9] == "almost_active"


def test_contact_tokens(spark):
    ids = [(0, "0A"), (16, "01Q"), (17, "11A"), (255, "FFA"), (4096, "0001Q"), (107844645, "5249D66L"),
           (-5, None), (None, None)]
    df = spark.createDataFrame(ids, "vanid bigint, want string")
    got = df.select("want", C.contact_token().alias("token")).collect()
    assert all(r.want == r.token for r in got)
