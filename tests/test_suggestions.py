"""Suggested shifts: their laws, the ranking against all pairs, and what people then chose."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.functions import columns as C
from shiftbook.plans import reports, suggestions
from shiftbook.sources import tables as T


def test_ranking_matches_all_pairs(spark, odd_dir):
    as_of = datetime(2026, 10, 1, 9)
    p = T.load_participants(spark, odd_dir)
    got = defaultdict(list)
    for r in sorted(jobs.shift_suggestions(spark, odd_dir, as_of, suggestions=4).collect(), key=lambda r: r.suggestion_rank):
        got[r.vanid].append((r.date, r.time, r.event, r.role))
    assert set(got) == {r.vanid for r in jobs.call_list(spark, odd_dir, as_of).collect()}
    shifts = suggestions.open_shifts(p, as_of, 14).collect()
    assert len(shifts) == len({(r.event, r.date, r.time, r.role) for r in shifts}) > 4
    past = Counter((r.vanid, r.role) for r in p.where(C.eligible() & (F.col("signup_date") < F.lit(as_of.date()))).collect())
    for vanid, found in got.items():
        chance = {(s.date, s.time, s.event, s.role): past[vanid, s.role] * s.in_role + 2 * s.for_newcomer for s in shifts}
        best = sorted(chance.values(), reverse=True)[:4]
        assert len(found) == len(set(found)) == 4
        assert all(abs(chance[s] - b) < 1e-9 for s, b in zip(found, best, strict=True))


def test_people_choose_the_role_suggested_first(spark, small_dir):
    """What was known on a past day, against the shifts that people took afterwards."""
    full, start = small_dir.replace("sf0.001", "sf0.1"), F.lit(date(2026, 9, 1))
    p = T.load_participants(spark, full)
    known = p.where(F.col("signup_date") < start).withColumn("status", F.when(F.col("date") >= start, "Scheduled").otherwise(F.col("status")))
    as_of = datetime(2026, 9, 1, 9)
    roster = reports.volunteer_roster(known, T.load_assignments(spark, full), T.load_overrides(spark, full), as_of)
    got = suggestions.shift_suggestions(known, reports.call_list(roster).select("vanid").distinct(), as_of).where("suggestion_rank = 1")
    took = (p.where(C.eligible() & (F.col("signup_date") >= start) & F.col("date").between(date(2026, 9, 2), date(2026, 9, 15)))
            .groupBy("vanid").agg(F.collect_set("role").alias("roles")))
    people, right = got.join(took, "vanid").agg(F.count("*"), F.count_if(F.array_contains("roles", F.col("role")))).first()
    assert people >= 100 and right >= 0.75 * people, (people, right)
