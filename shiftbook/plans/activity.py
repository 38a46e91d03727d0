"""Attendance and recruitment analyses over the sign-up history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.ranking import top_k
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules


def _completions(p: DataFrame, rules: Rules) -> DataFrame:
    """Eligible completions with a person id and a shift day."""
    return p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & C.completed(rules))


def _calendar(spark: SparkSession, first, n_days: int) -> DataFrame:
    """``n_days`` consecutive days starting at the column expression ``first``."""
    return spark.range(n_days).select(F.date_add(first, F.col("id").cast("int")).alias("day"))


def active_volunteers_daily(spark: SparkSession, p: DataFrame, as_of: datetime,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct volunteers completing a shift on each of the last 30 days (0
    allowed), plus one row with day NULL for the whole period."""
    t = C.today(as_of)
    days = rules.long_window_days
    q = _completions(p, rules).where(C.trailing_window(F.col("date"), t, days)).select("vanid", "date")
    # distinct (person, day) pairs once; both the daily and the period counts read them
    pairs = q.distinct()
    per_day = pairs.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("volunteers"))
    daily = (_calendar(spark, F.date_sub(t, days - 1), days).join(per_day, "day", "left")
             .select("day", F.coalesce("volunteers", F.lit(0)).cast("long").alias("volunteers")))
    total = pairs.agg(F.count_distinct("vanid").alias("volunteers")).select(
        F.lit(None).cast("date").alias("day"), "volunteers")
    return daily.unionByName(total)


def first_time_volunteers(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People whose first ever completion fell in the last 14 days."""
    t = C.today(as_of)
    per = (_completions(p, rules).groupBy("vanid")
           .agg(F.min("date").alias("first_completion"),
                F.count_if(F.col("date") <= t).alias("completions")))
    return per.where(C.trailing_window(F.col("first_completion"), t, rules.short_window_days))


def no_show_streaks(p: DataFrame, as_of: datetime, min_days: int = 2, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People whose outcome days since their latest completed day were all no-shows."""
    t = C.today(as_of)
    outcome = p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & (F.col("date") <= t)
                      & F.col("status").isin(rules.completed_status, rules.no_show_status))
    days = outcome.groupBy("vanid", "date").agg(
        F.max(F.col("status") == rules.completed_status).alias("completed_day"))
    last_done = days.where("completed_day").groupBy("vanid").agg(F.max("date").alias("_last"))
    after = (days.where(~F.col("completed_day")).join(last_done, "vanid", "left")
             .where(F.col("_last").isNull() | (F.col("date") > F.col("_last"))))
    return (after.groupBy("vanid").agg(F.count(F.lit(1)).cast("int").alias("no_show_days"),
                                       F.min("date").alias("since"))
            .where(F.col("no_show_days") >= min_days))


def reactivated_volunteers(p: DataFrame, as_of: datetime, lapse_days: int = 60,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People who completed a shift in the last 30 days after a gap of at least
    ``lapse_days`` since their previous completion day; their latest return."""
    t = C.today(as_of)
    days = _completions(p, rules).where(F.col("date") <= t).select("vanid", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("vanid").orderBy("date"))
    returns = (days.withColumn("previous_completion", prev)
               .where(C.trailing_window(F.col("date"), t, rules.long_window_days)
                      & (F.datediff("date", "previous_completion") >= lapse_days)))
    latest = returns.groupBy("vanid").agg(F.max(F.struct("date", "previous_completion")).alias("_r"))
    return latest.select("vanid", F.col("_r.date").alias("returned_on"),
                         F.col("_r.previous_completion").alias("previous_completion"),
                         F.datediff("_r.date", "_r.previous_completion").alias("gap_days"))


def monthly_retention_cohorts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Of the people whose first completion fell in a month, how many completed
    again in each later month, up to the last month with any completion."""
    months = (_completions(p, rules).select("vanid", F.trunc("date", "month").alias("month")).distinct())
    cohort = months.groupBy("vanid").agg(F.min("month").alias("cohort_month"))
    last_month = months.agg(F.max("month")).first()[0]
    if last_month is None:
        return months.sparkSession.createDataFrame(
            [], "cohort_month date, months_since int, cohort_size bigint, retained bigint")
    active = months.join(cohort, "vanid").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "vanid")
    retained = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("retained"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    span = F.months_between(F.lit(last_month), F.col("cohort_month")).cast("int")
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    return (grid.join(retained, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("long").alias("retained")))


def volunteer_streaks(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of consecutive weeks (Monday starts) with at least one completion."""
    weeks = _completions(p, rules).select("vanid", C.week_start(F.col("date")).alias("week")).distinct()
    order = F.row_number().over(Window.partitionBy("vanid").orderBy("week"))
    runs = weeks.withColumn("_run", F.unix_date("week") - 7 * order)
    return (runs.groupBy("vanid", "_run")
            .agg(F.min("week").alias("start_week"), F.max("week").alias("end_week"),
                 F.count(F.lit(1)).cast("int").alias("weeks"))
            .select("vanid", "start_week", "end_week", "weeks"))


def person_organizers(a: DataFrame) -> DataFrame:
    """Each assigned person's distinct non-NULL organizers."""
    return a.where(F.col("vanid").isNotNull() & F.col("organizer").isNotNull()).select(
        "vanid", "organizer").distinct()


def weekly_completions_by_organizer(p: DataFrame, a: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completions and distinct volunteers per turf organizer (NULL when none) and week."""
    per_week = (_completions(p, rules).groupBy("vanid", C.week_start(F.col("date")).alias("week"))
                .agg(F.count(F.lit(1)).alias("n")))
    with_org = per_week.join(person_organizers(a), "vanid", "left")
    return with_org.groupBy("organizer", "week").agg(
        F.sum("n").alias("completions"), F.count(F.lit(1)).alias("volunteers"))


def upcoming_daily_commitments(spark: SparkSession, p: DataFrame, as_of: datetime, days: int = 14,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standing sign-ups and distinct volunteers for each of the next ``days`` days."""
    t = C.today(as_of)
    rows = p.where(C.standing(rules) & (F.col("date") > t) & (F.col("date") <= F.date_add(t, days)))
    per_day = rows.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("signups"), F.count_distinct("vanid").alias("volunteers"))
    return (_calendar(spark, F.date_add(t, 1), days).join(per_day, "day", "left")
            .select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("signups", "volunteers")]))


def upcoming_shift_list(p: DataFrame, a: DataFrame, as_of: datetime, days: int = 7,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Confirmation call list: standing shifts in the next ``days`` days with
    contact details and the person's (smallest) turf organizer."""
    t = C.today(as_of)
    rows = p.where(F.col("vanid").isNotNull() & C.standing(rules)
                   & (F.col("date") > t) & (F.col("date") <= F.date_add(t, days)))
    org = person_organizers(a).groupBy("vanid").agg(F.min("organizer").alias("organizer"))
    return (skew_safe_join(rows, org, ["vanid"], "left")
            .select("vanid", "name", "phone", "cell_phone", "event", "date", "time", "status", "organizer")
            .distinct())


def event_turnout(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sign-ups and outcomes per event title and day."""
    def n(status):
        return F.count_if(C.truthy(F.col("status") == status))
    return p.groupBy("event", "date").agg(
        F.count(F.lit(1)).alias("signups"), n(rules.completed_status).alias("completed"),
        n(rules.no_show_status).alias("no_shows"), n(rules.declined_status).alias("declined"),
        n(rules.cancelled_status).alias("cancelled"))


def recruiter_yield(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per recruiter: people and shifts brought in, and how many were completed."""
    return (p.where(F.col("recruited_by").isNotNull()).groupBy("recruited_by")
            .agg(F.count_distinct("vanid").alias("people"), F.count(F.lit(1)).alias("shifts"),
                 F.count_if(C.truthy(F.col("status") == rules.completed_status)).alias("completed"))
            .withColumn("completion_rate", F.col("completed").cast("double") / F.col("shifts")))


def signup_lead_time(p: DataFrame) -> DataFrame:
    """Days from sign-up entry to shift day, per role (negative when entered late)."""
    return (p.where(F.col("date").isNotNull() & F.col("signup_date").isNotNull())
            .groupBy("role", F.datediff("date", "signup_date").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("shifts")))


def time_to_first_completion(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days from a person's first sign-up entry to their first eligible completion."""
    comp = C.truthy(C.completed(rules)) & F.col("date").isNotNull()
    per = (p.where(F.col("vanid").isNotNull()).groupBy("vanid")
           .agg(F.min("signup_date").alias("first_signup"),
                F.min(F.when(comp, F.col("date"))).alias("first_completion")))
    return (per.where(F.col("first_completion").isNotNull())
            .select("vanid", "first_signup", "first_completion",
                    F.datediff("first_completion", "first_signup").alias("days")))


def top_event_titles(p: DataFrame, k: int = 20) -> DataFrame:
    """The most used event titles after trimming and lower-casing."""
    titles = (p.where(F.col("event").isNotNull())
              .groupBy(F.lower(C.strip_edges(F.col("event"))).alias("title"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return top_k(titles, k, [F.col("rows").desc(), F.col("title").asc()], "title_rank").select(
        "title_rank", "title", "rows")
