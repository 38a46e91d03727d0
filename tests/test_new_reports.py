"""Call progress, households, turnout, scrubbed copies and volunteers of any period."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.functions import columns as C
from shiftbook.plans import reach, reports, turnout
from shiftbook.plans.scrubbing import scrubbed_signups
from shiftbook.schemas import PARTICIPANTS
from shiftbook.sources import tables as T
from tests.helpers import rows_of


def test_call_progress_matches_separate_call_lists(spark, odd_dir):
    first, follow = date(2026, 9, 10), 14
    p, a, o = (load(spark, odd_dir) for load in (T.load_participants, T.load_assignments, T.load_overrides))
    got = {(r.proper_organizer, r.day): (r.listed, r.took_shift)
           for r in jobs.organizer_call_progress(spark, odd_dir, first, first + timedelta(days=3), follow).collect()}
    signups, want = p.collect(), {}
    for day in (first + timedelta(days=i) for i in range(4)):
        known = p.where(F.col("signup_date") < F.lit(day))
        roster = reports.volunteer_roster(known, a, o, datetime(day.year, day.month, day.day, 9))
        listed = {(r.proper_organizer, r.vanid) for r in roster.where("not sched_bool <=> 'True'").collect()}
        took = {r.vanid for r in signups if r.signup_date and day <= r.signup_date < day + timedelta(days=follow) and r.date and r.date > day
                and r.status not in (None, "Cancelled", "Declined") and r.role not in (None, "Textbanker")}
        for organizer in {organizer for organizer, _ in listed}:
            people = {v for n, v in listed if n == organizer}
            want[organizer, day] = (len(people), len(people & took))
    assert got == want and any(took for _, took in got.values())


def test_households_hold_every_person_once(spark, odd_dir):
    roster = jobs.volunteer_roster(spark, odd_dir).collect()
    got = {r.household_id: r for r in jobs.household_roster(spark, odd_dir).collect()}
    by_number = defaultdict(set)
    numbers = T.load_participants(spark, odd_dir).where("vanid is not null and vanid <> 99999999").select(
        "vanid", C.normalize_phone(F.col("phone")), C.normalize_phone(F.col("cell_phone"))).distinct().collect()
    for vanid, *found in numbers:
        for number in filter(None, found):
            by_number[number].add(vanid)
    home = {v: v for v in [r.vanid for r in roster] + [r[0] for r in numbers]}
    changed = True
    while changed:
        changed = False
        for people in by_number.values():
            least = min(home[v] for v in people)
            for v in people:
                changed |= home[v] != least
                home[v] = least
    lines, tiers = defaultdict(list), ["super_active", "active", "almost_active", "drop_off"]
    for r in roster:
        lines[home[r.vanid]].append(r)
    assert set(got) == set(lines)
    for household, members in lines.items():
        best = min(members, key=lambda r: (tiers.index(r.curr_status), r.vanid, r.proper_organizer.encode()))
        r = got[household]
        assert (r.members, r.scheduled_members) == (len({m.vanid for m in members}), len({m.vanid for m in members if m.sched_bool == "True"}))
        assert (r.vanid, r.proper_organizer, r.curr_status, r.phone) == (best.vanid, best.proper_organizer, best.curr_status, best.phone)
    assert any(r.members > 1 for r in got.values())


def test_turnout_forecast_is_near_the_truth(spark, small_dir):
    """What was known on a past day, with all later shifts still open, against how they ended."""
    start = F.lit(date(2026, 9, 1))
    truth = T.load_participants(spark, small_dir.replace("sf0.001", "sf0.1")).where(F.col("signup_date") < start).cache()
    known = truth.withColumn("status", F.when(F.col("date") >= start, "Scheduled").otherwise(F.col("status")))
    got = turnout.expected_turnout(known, datetime(2026, 9, 1, 9)).cache()
    assert got.where("expected < 0 or expected > signups").count() == 0
    expected = {r.date: r.n for r in got.groupBy("date").agg(F.sum("expected").alias("n")).collect()}
    ended = {r.date: r.n for r in truth.where((F.col("status") == "Completed") & F.col("date").isin(list(expected)))
             .groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert len(expected) == 14
    assert sum(abs(n - ended.get(d, 0)) for d, n in expected.items()) <= 0.15 * sum(ended.values())


def test_turnout_counts_every_standing_signup(spark, odd_dir):
    p = T.load_participants(spark, odd_dir)
    standing = p.where("status in ('Scheduled', 'Confirmed', 'Conf Twice', 'Sched-Web') and date between '2026-10-02' and '2026-10-15'")
    got = jobs.expected_turnout(spark, odd_dir).collect()
    assert {(r.event, r.date): r.signups for r in got} == dict(Counter((r.event, r.date) for r in standing.collect()))
    empty = turnout.expected_turnout(p.where("date > '2026-10-01'"), datetime(2026, 10, 1, 9))
    assert {r.expected for r in empty.collect()} == {0.0}


def test_scrubbed_keys(spark, odd_dir):
    p = T.load_participants(spark, odd_dir)
    for secret in ("made-up secret", "x" * 100):
        got = scrubbed_signups(p.select("*"), secret)
        keys = {hmac.new(secret.encode(), f"person:{r.vanid}".encode(), hashlib.sha256).hexdigest(): r["n"]
                for r in p.where("vanid is not null").groupBy("vanid").agg(F.count("*").alias("n")).collect()}
        assert {r.person_key: r.n for r in got.where("person_key is not null").groupBy("person_key").agg(F.count("*").alias("n")).collect()} == keys
        kept = ["event", "date", "time", "status", "role", "signup_date"]
        assert rows_of(got.select(kept).collect()) == rows_of(p.select(kept).collect())
        assert got.where("recruiter_key is null").count() == p.where("recruited_by is null").count()
        assert got.select("recruiter_key").distinct().count() == p.select("recruited_by").distinct().count()
    first, second = ({r[0] for r in scrubbed_signups(p).select("person_key").distinct().collect()} - {None} for _ in range(2))
    assert not first & second  # without a secret each copy has keys of its own


def test_periods_come_from_stored_days(spark, small_dir, scratch):
    got = {r[:2]: r[2] for r in jobs.active_volunteers_any_period(spark, small_dir, out_root=scratch).collect()}
    done = [(r.vanid, r.date) for r in jobs.filters.completed_shifts(T.load_participants(spark, small_dir)).where("vanid is not null and date is not null").collect()]
    assert len(got) == 66
    assert sum(abs(n - len({v for v, d in done if a <= d <= b})) <= 0.05 * n + 1 for (a, b), n in got.items()) >= 63
    # A made-up correction: nobody completed a shift on that day after all.
    root, day = os.path.join(scratch, "daily_volunteers"), max(d for _, d in done)
    other = [(date(2020, 1, 1), date(2020, 1, 2)), (day, day), (day, day)]
    assert reach.active_in_periods(spark, root, other).where("approx_volunteers > 0").count() == 1
    p = spark.createDataFrame([(1, "Canvass", day, None, None, None, None, "No Show", "Canvasser", None, None)], PARTICIPANTS)
    reach.store_days(spark, reach.day_sketches(p), root)
    assert [r[2] for r in reach.active_in_periods(spark, root, other).collect()] == [0, 0]
    again = {r[:2]: r[2] for r in reach.active_in_periods(spark, root, list(got)).collect()}
    assert {k for k in got if got[k] != again[k]} <= {k for k in got if k[0] <= day <= k[1]}


def test_lost_ids_are_restored(spark, odd_dir):
    # Made-up people: Ann is unique, two people are called Bo and share a number.
    def row(vanid, name, phone, cell=None):
        return vanid, "Canvass", None, None, name, phone, cell, "Completed", "Canvasser", None, None
    known = [row(1, "Doe, Ann", "(555) 010-0001"), row(2, "Roe, Bo", "5550100002"), row(3, "Roe, Bo", None, "5550100002"), row(4, "", "5550100004")]
    lost = [row(None, " doe, ANN ", None, "1-555-010-0001"), row(99999999, "Roe, Bo", "5550100002"), row(99999999, "", "5550100004"),
            row(None, "Doe, Ann", "5550100002"), row(99999999, "Doe, Ann", "5550100001")]
    p = spark.createDataFrame(known + lost * 2, PARTICIPANTS)
    got = Counter((r.given_vanid, r.name, r.vanid) for r in jobs.clusters.restore_scrubbed_ids(p, (99999999,)).collect())
    assert got == Counter({(r[0], r[4], r[0]): 1 for r in known} | {
        (None, " doe, ANN ", 1): 2, (99999999, "Roe, Bo", 99999999): 2, (99999999, "", 99999999): 2, (None, "Doe, Ann", None): 2, (99999999, "Doe, Ann", 1): 2})
    odd = jobs.restore_scrubbed_ids(spark, odd_dir)
    assert rows_of(odd.drop("vanid").collect()) == rows_of(T.load_participants(spark, odd_dir).collect())


def test_handovers_match_plain_counting(spark, small_dir):
    done = defaultdict(set)
    for r in jobs.filters.completed_shifts(T.load_participants(spark, small_dir)).where("vanid is not null and date is not null").collect():
        done[r.vanid].add(r.date)
    held = defaultdict(lambda: defaultdict(set))
    for r in T.load_table(spark, small_dir, T.ASSIGNMENT_EXPORTS).where("organizer is not null").collect():
        held[r.exported_on][r.vanid].add(r.organizer)
    want, days, month = defaultdict(lambda: [0, 0, 0]), sorted(held), timedelta(days=28)
    for before, day in zip(days, days[1:]):
        for vanid, to in held[day].items():
            if day <= date(2026, 10, 1) - month and len(to) == len(held[before][vanid]) == 1:
                was = any(day - month <= d < day for d in done[vanid])
                counts = want[day, *held[before][vanid], *to]
                counts[0] += 1
                counts[1] += was
                counts[2] += was and any(day <= d < day + month for d in done[vanid])
    got = {tuple(r)[:3]: list(r)[3:] for r in jobs.handover_outcomes(spark, small_dir).collect()}
    assert {k: v[:3] for k, v in got.items()} == dict(want)
    assert all(v[3] == (v[2] / v[1] if v[1] else None) for v in got.values())
