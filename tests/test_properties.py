"""Laws the operators must keep whatever the data."""

from __future__ import annotations


import random
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.plans.clusters import connected_people
from shiftbook.sources import snapshots
from shiftbook.plans import sketches
from shiftbook.schemas import PARTICIPANTS
from tests.helpers import rows_of

AS_OF = datetime(2026, 10, 1, 9)


def test_a_chain_of_shared_phones_is_one_component(spark):
    # Made-up links: every person shares one number with the next.
    n = 1200
    links = spark.range(n).select(F.col("id").alias("vanid"), F.explode(F.array("id", F.col("id") + 1)).alias("number"))
    labels = {(r.vanid, r.label) for r in connected_people(links).collect()}
    assert labels == {(k, 0) for k in range(n)}


@pytest.mark.parametrize("change", ["missing", "renamed", "retyped"])
def test_schema_drift_is_an_error(spark, odd_dir, scratch, change):
    a = spark.read.parquet(f"{odd_dir}/region_assignment.parquet")
    changed = {"missing": a.drop("organizer"), "renamed": a.withColumnRenamed("organizer", "turf"),
               "retyped": a.withColumn("vanid", F.col("vanid").cast("string"))}[change]
    changed.write.parquet(f"{scratch}/region_assignment.parquet")
    with pytest.raises(ValueError, match="organizer|vanid"):
        jobs.load_region_assignment(spark, scratch)


def test_home_folder_chains_the_jobs(spark, odd_dir, scratch):
    spark.conf.set("spark.shiftbook.home", scratch)
    try:
        merged = rows_of(jobs.merge_sheet_exports(spark, odd_dir).collect())
        assert rows_of(jobs._p(spark, odd_dir).collect()) == merged
        assert rows_of(jobs.merge_sheet_exports(spark, odd_dir).collect()) == merged
        jobs.set_current_status(spark, odd_dir)
        jobs.set_current_status(spark, odd_dir)
        assert len(snapshots.list_versions(spark, f"{scratch}/current_status")) == 2
    finally:
        spark.conf.unset("spark.shiftbook.home")


def test_streams_read_folder_datasets_and_later_files(spark, odd_dir, scratch):
    rows = spark.read.parquet(f"{odd_dir}/event_participants.parquet")
    tables, state = f"{scratch}/tables", f"{scratch}/state"
    first = rows.where(F.col("vanid") % 2 == 0)
    first.repartition(3).write.parquet(f"{tables}/event_participants.parquet")
    assert jobs.streaming_person_counters(spark, tables, state).agg(F.sum("signups")).first()[0] == first.count()
    rows.where(F.col("vanid") % 2 == 1).write.mode("append").parquet(f"{tables}/event_participants.parquet")
    again = jobs.streaming_person_counters(spark, tables, state).agg(F.sum("signups")).first()[0]
    assert again == rows.where("vanid is not null").count()


def test_rolling_counts_are_ordered(spark, odd_dir):
    r = jobs.rolling_completions(spark, odd_dir).join(jobs.daily_completions(spark, odd_dir), ["vanid", "date"])
    assert r.where((F.col("completions") > F.col("cnt_comp_14"))
                   | (F.col("cnt_comp_14") > F.col("cnt_comp_30"))).count() == 0


def test_distinct_ids_give_distinct_tokens(spark, odd_dir):
    links = jobs.contact_links(spark, odd_dir)
    assert links.count() == links.select("token").distinct().count()
    bad = links.where(F.length("token") != F.length(F.hex("vanid")) + 1).count()
    assert bad == 0


def test_approx_weekly_reach_within_error(spark, odd_dir):
    p = jobs._p(spark, odd_dir)
    approx = sketches.approx_weekly_reach(p)
    exact = (p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & F.col("recruited_by").isNotNull())
             .groupBy("recruited_by", F.to_date(F.date_trunc("week", "date")).alias("week"))
             .agg(F.count_distinct("vanid").alias("exact")))
    joined = exact.join(approx, ["recruited_by", "week"], "full")
    total = joined.count()
    assert joined.where(F.col("exact").isNull() | F.col("approx_people").isNull()).count() == 0
    within = joined.where(F.abs(F.col("approx_people") - F.col("exact")) <= 0.05 * F.col("exact") + 1).count()
    assert within >= 0.95 * total
    assert joined.where(F.col("approx_people") < 1).count() == 0


def test_approx_quantiles_rank_bound(spark, odd_dir):
    p = jobs._p(spark, odd_dir)
    counts = sorted(r[0] for r in p.where("vanid IS NOT NULL").groupBy("vanid").count().select("count").collect())
    n = len(counts)
    got = {r.q: r.shifts for r in sketches.approx_shift_quantiles(p).collect()}
    previous = None
    for q, v in sorted(got.items()):
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v)
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n
        assert previous is None or v >= previous
        previous = v


def test_tier_counts_sum_to_people(spark, odd_dir):
    counts = jobs.tier_counts(spark, odd_dir).collect()
    assert len(counts) == 4
    assert sum(r.volunteers for r in counts) == jobs.activity_tier(spark, odd_dir).count()


def test_book_plan_stays_in_the_jvm(spark, small_dir):
    b = jobs.engagement_book(spark, small_dir)
    plan = b._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "Window" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan)


def test_scan_prunes_columns(spark, small_dir):
    df = jobs.completed_total(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vanid:bigint,event:string,name:string,status:string,role:string>" in plan \
        or "struct<vanid:bigint,event:string,name:string,status:string,role:string>" in plan



def test_competition_rank_matches_sql_rank(spark):
    import random
    from pyspark.sql import Window
    from shiftbook.operators.ranking import competition_rank
    rng = random.Random(3)
    rows = [(f"org{i}", rng.randint(0, 4), rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "o string, a bigint, b bigint")
    got = competition_rank(df, ["a", "b"], "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("a").desc(), F.col("b").desc())))
    assert rows_of(got.select("o", "a", "b", "r").collect()) == rows_of(want.collect())


def test_daily_status_changes_against_brute_force(spark, odd_dir):
    from datetime import timedelta
    rows = jobs._p(spark, odd_dir).collect()
    assignments = {}
    for r in jobs._a(spark, odd_dir).collect():
        assignments[r.vanid] = assignments.get(r.vanid, 0) + 1

    def eligible(r):
        if r.event is None or r.role is None:
            return False
        low = r.event.lower()
        cancelled = len(low) >= 10 and low[1:10] == "cancelled"
        return not cancelled and "1:1" not in low and r.role != "Textbanker"

    def state(at):
        today = at.date()
        tiers, flags = {}, {}
        people = {r.vanid for r in rows if r.vanid is not None and eligible(r)}
        for v in people:
            comp = [r.date for r in rows if r.vanid == v and eligible(r) and r.status == "Completed" and r.date]
            k = assignments.get(v, 1)
            c14 = k * sum(1 for d in comp if today - timedelta(days=13) <= d <= today)
            c30 = k * sum(1 for d in comp if today - timedelta(days=29) <= d <= today)
            tiers[v] = ("super_active" if c14 >= 2 else "drop_off" if c14 == 0
                        else "active" if c30 >= 2 else "almost_active")
        live = {}
        for r in rows:
            if r.vanid is None or r.status in (None, "Cancelled", "Declined") or r.role in (None, "Textbanker"):
                continue
            live.setdefault(r.vanid, []).append(r.date)
        for v, days in live.items():
            last = None if any(d is None for d in days) else max(days)
            flags[v] = "True" if last is not None and datetime(last.year, last.month, last.day) > at else "False"
        return tiers, flags

    now, before = AS_OF, AS_OF - timedelta(days=1)
    t1, f1 = state(before)
    t2, f2 = state(now)
    want = set()
    for v in set(t1) | set(t2):
        if t1.get(v) != t2.get(v) or f1.get(v) != f2.get(v):
            want.add((v, t1.get(v), t2.get(v), f1.get(v), f2.get(v)))
    got = {tuple(r) for r in jobs.daily_status_changes(spark, odd_dir).collect()}
    assert got == want


def test_profile_agrees_with_the_separate_jobs(spark, odd_dir):
    prof = jobs.person_engagement_profile(spark, odd_dir)
    assert prof.count() == prof.select("vanid").distinct().count() == jobs.activity_tier(spark, odd_dir).count()
    fr = jobs.flake_rate(spark, odd_dir).toDF("vanid", "ct", "cf", "fr")
    tier = jobs.activity_tier(spark, odd_dir).toDF("vanid", "t")
    sched = jobs.scheduled_flag(spark, odd_dir).toDF("vanid", "s")
    po = (jobs.proper_organizer(spark, odd_dir).groupBy("vanid")
          .agg(F.min("proper_organizer").alias("po"), F.count_distinct("proper_organizer").alias("poc")))
    j = prof.join(fr, "vanid", "left").join(tier, "vanid", "left").join(sched, "vanid", "left").join(po, "vanid", "left")
    same = (F.col("cnt_comp_tot").eqNullSafe(F.col("ct")) & F.col("cnt_flake").eqNullSafe(F.col("cf"))
            & F.col("flake_rate").eqNullSafe(F.col("fr")) & F.col("curr_status").eqNullSafe(F.col("t"))
            & F.col("sched_bool").eqNullSafe(F.col("s")) & F.col("proper_organizer").eqNullSafe(F.col("po"))
            & (F.col("organizer_count") == F.col("poc")))
    assert j.where(~same).count() == 0


def test_numbering_is_exact_on_a_large_skewed_frame(spark):
    from pyspark.sql import Window
    from shiftbook.operators.ranking import numbered
    # one group holds a third of the rows; a second branch re-reads the frame
    df = spark.range(150_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("t"), F.col("id").alias("v"))
    got = numbered(df, ["g"], [F.col("t"), F.col("v")], "n", partitions=37)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("t", "v")).cast("int"))
    assert got.count() == 150_000
    assert got.join(want, ["g", "t", "v", "n"], "left_anti").count() == 0


def test_call_list_ranks_are_gapless_on_the_larger_set(spark):
    from tests.conftest import data_dir
    tables = os.path.join(data_dir(), "sf0.1")
    calls = jobs.call_list(spark, tables)
    unscheduled = jobs.filter_roster(spark, tables).count()
    per = calls.groupBy("proper_organizer").agg(F.count(F.lit(1)).alias("n"), F.min("call_rank").alias("lo"),
                                                F.max("call_rank").alias("hi"),
                                                F.count_distinct("call_rank").alias("d"))
    assert calls.count() == unscheduled
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
