"""The report: roster, call lists, tier counts and the organizer scoreboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.features import sched_flag
from shiftbook.operators.organizer import resolve_proper_organizer
from shiftbook.operators.ranking import competition_rank, numbered
from shiftbook.operators.tiers import activity_tier
from shiftbook.rules import CONTACT_URL_PREFIX, DEFAULT_RULES, Rules

ROSTER_COLUMNS = ["vanid", "proper_organizer", "curr_status", "sched_bool", "name", "phone",
                  "cell_phone", "myc_url"]


def latest_contact(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Name and phones from each engaged person's latest-dated eligible sign-up
    (NULL dates lowest; ties by greatest name, phone, cell phone)."""
    key = F.struct("date", "name", "phone", "cell_phone")
    return (p.where(F.col("vanid").isNotNull() & C.eligible(rules))
            .groupBy("vanid").agg(F.max(key).alias("_c"))
            .select("vanid", F.col("_c.name").alias("name"), F.col("_c.phone").alias("phone"),
                    F.col("_c.cell_phone").alias("cell_phone")))


def person_summary(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES,
                   lifetime: bool = False) -> DataFrame:
    """One row per engaged person (non-NULL id with an eligible sign-up) with the
    raw 14/30-day completion counts, scheduled flag, latest field recruiter and
    latest contact details, from a single aggregation over the sign-ups.  With
    ``lifetime`` also sign-ups, lifetime completions and flakes (rows with a
    name, NULL when none qualify) and first and last completion days."""
    t = C.today(as_of)
    elig = C.truthy(C.eligible(rules))
    comp = C.truthy(C.completed(rules))
    live = C.truthy(C.live(rules))
    in_short = C.truthy(C.trailing_window(F.col("date"), t, rules.short_window_days))
    in_long = C.truthy(C.trailing_window(F.col("date"), t, rules.long_window_days))
    named = F.col("name").isNotNull()
    flk = C.truthy(C.flaked(rules))
    extra = [F.count(F.lit(1)).alias("signups"),
             F.count_if(comp).alias("_comp"), F.count_if(comp & named).alias("_comp_named"),
             F.count_if(flk).alias("_flake"), F.count_if(flk & named).alias("_flake_named"),
             F.min(F.when(comp, F.col("date"))).alias("first_completion"),
             F.max(F.when(comp, F.col("date"))).alias("last_completion")] if lifetime else []
    per = (p.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(
        *extra,
        F.count_if(elig).alias("_eligible"),
        F.count_if(comp & in_short).alias("c14"),
        F.count_if(comp & in_long).alias("c30"),
        F.count_if(live).alias("_live"),
        F.count_if(live & F.col("date").isNull()).alias("_live_undated"),
        F.max(F.when(live, F.col("date"))).alias("_live_max"),
        F.max(F.when(C.truthy(C.recruited(rules)), C.latest_key(F.col("recruited_by")))).alias("_recruit"),
        F.max(F.when(elig, F.struct("date", "name", "phone", "cell_phone"))).alias("_contact")))
    last_shift = F.when(F.col("_live_undated") == 0, F.col("_live_max"))
    lifetime_cols = ["signups",
                     F.when(F.col("_comp") > 0, F.col("_comp_named")).alias("cnt_comp_tot"),
                     F.when(F.col("_flake") > 0, F.col("_flake_named")).alias("cnt_flake"),
                     "first_completion", "last_completion"] if lifetime else []
    return per.where(F.col("_eligible") > 0).select(
        "vanid", "c14", "c30", *lifetime_cols,
        F.when(F.col("_live") > 0, sched_flag(last_shift, as_of)).alias("sched_bool"),
        F.col("_recruit.v").alias("last_recruit"),
        F.col("_contact.name").alias("name"), F.col("_contact.phone").alias("phone"),
        F.col("_contact.cell_phone").alias("cell_phone"))


def volunteer_roster(p: DataFrame, a: DataFrame, overrides: DataFrame, as_of: datetime,
                     base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One line per volunteer and responsible organizer with tier, scheduled flag,
    latest contact details and link.

    The sign-ups are read once (``person_summary``); assignments give each
    person's distinct turf organizers and, in compat mode, the multiplier of
    the tier counts."""
    a = a.where(F.col("vanid").isNotNull())
    orgs = a.select("vanid", "organizer").distinct()
    k = a.groupBy("vanid").agg(F.count(F.lit(1)).alias("k"))
    mult = F.lit(1) if rules.is_documented else F.coalesce(F.col("k"), F.lit(1))
    people = (person_summary(p, as_of, rules).join(k, "vanid", "left")
              .withColumn("curr_status", C.tier(F.col("c14") * mult, F.col("c30") * mult, rules)))
    with_orgs = resolve_proper_organizer(people.join(orgs, "vanid", "left"), overrides, rules)
    return (with_orgs.withColumn("myc_url", C.contact_link(base_url))
            .select(*ROSTER_COLUMNS).dropDuplicates(["vanid", "proper_organizer"]))


def filter_roster(roster: DataFrame, tiers: list[str] | None = None, scheduled: str | None = "False",
                  organizer: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Narrow the roster by tiers, scheduled state ('True', 'False' or None for
    both; NULL counts as not scheduled) and exact organizer name."""
    cond = F.col("curr_status").isin(*(tiers if tiers is not None else rules.tiers))
    is_sched = C.truthy(F.col("sched_bool") == "True")
    if scheduled == "True":
        cond = cond & is_sched
    elif scheduled == "False":
        cond = cond & ~is_sched
    if organizer is not None:
        cond = cond & (F.col("proper_organizer") == F.lit(organizer))
    return roster.where(cond)


def call_list(roster: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each organizer's unscheduled volunteers in calling order: tier from
    super_active down to drop_off, then id."""
    unscheduled = roster.where(~C.truthy(F.col("sched_bool") == "True"))
    ranked = numbered(unscheduled, ["proper_organizer"],
                      [C.tier_rank(F.col("curr_status"), rules), F.col("vanid")], "call_rank")
    return ranked.select("proper_organizer", "call_rank", "vanid", "curr_status", "name", "phone",
                         "cell_phone", "myc_url")


def _tier_columns(rules: Rules) -> list:
    """Per-tier counts over rows that are already one per person and group."""
    return [F.count_if(F.col("curr_status") == t).alias(t) for t in rules.tiers]


def tier_counts(spark: SparkSession, tiers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Volunteers per tier, all tiers present."""
    counts = tiers.groupBy("curr_status").agg(F.count(F.lit(1)).alias("volunteers"))
    names = spark.createDataFrame([(t,) for t in rules.tiers], "curr_status string")
    return (F.broadcast(names).join(counts, "curr_status", "left")
            .select("curr_status", F.coalesce("volunteers", F.lit(0)).cast("long").alias("volunteers")))


def organizer_tier_counts(roster: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct volunteers per responsible organizer and tier (roster rows are
    one per person and organizer)."""
    return roster.groupBy("proper_organizer").agg(*_tier_columns(rules))


def organizer_scheduled_counts(roster: DataFrame) -> DataFrame:
    """Distinct volunteers per organizer and how many are scheduled."""
    return roster.groupBy("proper_organizer").agg(
        F.count(F.lit(1)).alias("volunteers"),
        F.count_if(C.truthy(F.col("sched_bool") == "True")).alias("scheduled"))


def organizer_leaderboard(roster: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Organizers ranked by volunteers in the top two tiers, then by scheduled
    volunteers; 'Not Assigned' is left out."""
    top_two = F.col("curr_status").isin(*rules.tiers[:2])
    board = (roster.where(F.col("proper_organizer") != F.lit(rules.not_assigned))
             .groupBy("proper_organizer").agg(
                 F.count_if(C.truthy(top_two)).alias("top_two"),
                 F.count_if(C.truthy(F.col("sched_bool") == "True")).alias("scheduled")))
    return competition_rank(board, ["top_two", "scheduled"], "board_rank").select(
        "proper_organizer", "top_two", "scheduled", "board_rank")


def region_tier_counts(p: DataFrame, a: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct volunteers per organizing region and tier (region NULL when unassigned)."""
    regions = a.where(F.col("vanid").isNotNull()).select("vanid", "region").distinct()
    people = activity_tier(p, a, as_of, rules).join(regions, "vanid", "left")
    return people.groupBy("region").agg(*_tier_columns(rules))


def flake_rate(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lifetime completions, flakes and the share of decided shifts flaked, per
    person with a completion or a flake (one aggregation over the sign-ups)."""
    named = F.col("name").isNotNull()
    comp = C.truthy(C.completed(rules))
    flk = C.truthy(C.flaked(rules))
    per = (p.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(
        F.count_if(comp).alias("_c"), F.count_if(comp & named).alias("_cn"),
        F.count_if(flk).alias("_f"), F.count_if(flk & named).alias("_fn"))
        .where((F.col("_c") > 0) | (F.col("_f") > 0)))
    cnt_comp = F.when(F.col("_c") > 0, F.col("_cn"))
    cnt_flake = F.when(F.col("_f") > 0, F.col("_fn"))
    f = F.coalesce(cnt_flake, F.lit(0))
    c = F.coalesce(cnt_comp, F.lit(0))
    return per.select("vanid", cnt_comp.alias("cnt_comp_tot"), cnt_flake.alias("cnt_flake"),
                      F.when(f + c > 0, f.cast("double") / (f + c)).alias("flake_rate"))


def person_engagement_profile(p: DataFrame, a: DataFrame, overrides: DataFrame, as_of: datetime,
                              base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One dense row per engaged person with every engagement feature.

    Built from one aggregation over the sign-ups (``person_summary`` with the
    lifetime counts); the responsible organizer shown is the smallest one when
    a person has several, and ``organizer_count`` says how many there are."""
    a = a.where(F.col("vanid").isNotNull())
    orgs = a.select("vanid", "organizer").distinct()
    k = a.groupBy("vanid").agg(F.count(F.lit(1)).alias("k"))
    mult = F.lit(1) if rules.is_documented else F.coalesce(F.col("k"), F.lit(1))
    people = (person_summary(p, as_of, rules, lifetime=True).join(k, "vanid", "left")
              .withColumn("curr_status", C.tier(F.col("c14") * mult, F.col("c30") * mult, rules)))
    resolved = resolve_proper_organizer(people.join(orgs, "vanid", "left"), overrides, rules)
    person_cols = ["vanid", "name", "phone", "cell_phone", "last_recruit", "sched_bool", "signups",
                   "cnt_comp_tot", "cnt_flake", "c14", "c30", "first_completion", "last_completion", "curr_status"]
    per = resolved.groupBy(*person_cols).agg(
        F.min("organizer").alias("organizer"), F.min("proper_organizer").alias("proper_organizer"),
        F.count_distinct("proper_organizer").alias("organizer_count"))
    f = F.coalesce(F.col("cnt_flake"), F.lit(0))
    c = F.coalesce(F.col("cnt_comp_tot"), F.lit(0))
    return per.select(
        "vanid", "name", C.split_last_name().alias("last_name"), C.split_first_name().alias("first_name"),
        "phone", "cell_phone", "organizer", "last_recruit", "proper_organizer", "organizer_count", "sched_bool",
        "signups", "cnt_comp_tot", "cnt_flake",
        F.when(f + c > 0, f.cast("double") / (f + c)).alias("flake_rate"),
        F.col("c14").alias("comp_14"), F.col("c30").alias("comp_30"),
        "first_completion", "last_completion", "curr_status", C.contact_link(base_url).alias("myc_url"))


def daily_status_changes(p: DataFrame, a: DataFrame, as_of: datetime, previous: datetime,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Engaged people whose activity tier or scheduled flag differs between two
    runs of the book (``previous`` and ``as_of``), so organizers see who moved
    since the last refresh.  Flags of people without a standing shift are NULL.

    Both states come from one aggregation over the sign-ups: the completion
    counts of both windows and the person's latest standing shift day."""
    elig = C.truthy(C.eligible(rules))
    comp = C.truthy(C.completed(rules))
    live = C.truthy(C.live(rules))

    def in_window(at, days):
        return C.truthy(C.trailing_window(F.col("date"), C.today(at), days))
    per = (p.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(
        F.count_if(elig).alias("_eligible"),
        F.count_if(comp & in_window(previous, rules.short_window_days)).alias("b14"),
        F.count_if(comp & in_window(previous, rules.long_window_days)).alias("b30"),
        F.count_if(comp & in_window(as_of, rules.short_window_days)).alias("n14"),
        F.count_if(comp & in_window(as_of, rules.long_window_days)).alias("n30"),
        F.count_if(live).alias("_live"),
        F.count_if(live & F.col("date").isNull()).alias("_live_undated"),
        F.max(F.when(live, F.col("date"))).alias("_live_max"))
        .where(F.col("_eligible") > 0))
    k = a.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(F.count(F.lit(1)).alias("k"))
    mult = F.lit(1) if rules.is_documented else F.coalesce(F.col("k"), F.lit(1))
    last_shift = F.when(F.col("_live_undated") == 0, F.col("_live_max"))
    both = per.join(k, "vanid", "left").select(
        "vanid",
        C.tier(F.col("b14") * mult, F.col("b30") * mult, rules).alias("tier_before"),
        C.tier(F.col("n14") * mult, F.col("n30") * mult, rules).alias("tier_now"),
        F.when(F.col("_live") > 0, sched_flag(last_shift, previous)).alias("sched_before"),
        F.when(F.col("_live") > 0, sched_flag(last_shift, as_of)).alias("sched_now"))
    changed = (~F.col("tier_before").eqNullSafe(F.col("tier_now"))
               | ~F.col("sched_before").eqNullSafe(F.col("sched_now")))
    return both.where(changed)


def recruiter_retention(p: DataFrame, min_completions: int = 2, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per recruiter: the distinct people credited to them on any sign-up, and
    how many of those people completed at least ``min_completions`` eligible
    shifts in all, to see which recruiters bring volunteers who stay."""
    credited = (p.where(F.col("vanid").isNotNull() & F.col("recruited_by").isNotNull())
                .select("recruited_by", "vanid").distinct())
    completions = (p.where(F.col("vanid").isNotNull() & C.completed(rules))
                   .groupBy("vanid").agg(F.count(F.lit(1)).alias("_done")))
    kept = C.truthy(F.col("_done") >= min_completions)
    return (credited.join(completions, "vanid", "left")
            .groupBy("recruited_by")
            .agg(F.count(F.lit(1)).alias("people"), F.count_if(kept).alias("retained"))
            .withColumn("retention_rate", F.col("retained").cast("double") / F.col("people")))


def organizer_workload(p: DataFrame, roster: DataFrame, as_of: datetime, days: int = 7,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per responsible organizer: volunteers, unscheduled volunteers in the top
    two tiers (the first calls to make) and standing sign-ups of their
    volunteers in the next ``days`` days (confirmation calls)."""
    t = C.today(as_of)
    upcoming = (p.where(F.col("vanid").isNotNull() & C.standing(rules)
                        & (F.col("date") > t) & (F.col("date") <= F.date_add(t, days)))
                .groupBy("vanid").agg(F.count(F.lit(1)).alias("_upcoming")))
    top_two = C.truthy(F.col("curr_status").isin(*rules.tiers[:2]))
    unscheduled = ~C.truthy(F.col("sched_bool") == "True")
    return (roster.join(upcoming, "vanid", "left")
            .groupBy("proper_organizer")
            .agg(F.count(F.lit(1)).alias("volunteers"),
                 F.count_if(top_two & unscheduled).alias("unscheduled_top_two"),
                 F.coalesce(F.sum("_upcoming"), F.lit(0)).cast("long").alias("upcoming_shifts")))
