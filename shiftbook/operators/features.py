"""Per-person and per-day features of the sign-up table.

All person-level values are aggregates (``groupBy`` with map-side partial
aggregation), never a window over a person's raw rows, so a person id that
carries a large share of the rows costs no more than any other.  Windows are
only used over the per-person-day table, whose size per person is bounded by
the number of calendar days.

"Latest" follows one rule everywhere: the row with the greatest (date, time),
where a NULL date ranks above every date and, within a day, a NULL time above
every time; times compare as text; remaining ties go to the greatest value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.rules import DEFAULT_RULES, Rules


def _latest_value(p: DataFrame, value: str, alias: str) -> DataFrame:
    return (p.groupBy("vanid")
            .agg(F.max(C.latest_key(F.col(value))).alias("_k"))
            .select("vanid", F.col("_k.v").alias(alias)))


def latest_event(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each person's last attended event and its date.  A NULL id forms its own row."""
    k = C.latest_key(F.col("event"))
    return (p.where(C.attended(rules))
            .groupBy("vanid").agg(F.max(k).alias("_k"))
            .select("vanid", F.col("_k.d").alias("last_date"), F.col("_k.v").alias("last_event")))


def latest_recruiter(p: DataFrame) -> DataFrame:
    """Each person's recruiter on their latest shift that has one, any role."""
    return _latest_value(p.where(F.col("recruited_by").isNotNull()), "recruited_by", "last_recruit")


def latest_field_recruiter(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As ``latest_recruiter`` without the excluded roles; the book's recruiter."""
    return _latest_value(p.where(F.col("vanid").isNotNull() & C.recruited(rules)),
                         "recruited_by", "last_recruit")


def latest_live_shift(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Date of each person's latest standing shift; NULL when one lacks a date."""
    return (p.where(F.col("vanid").isNotNull() & C.live(rules))
            .groupBy("vanid")
            .agg(F.when(F.count_if(F.col("date").isNull()) == 0, F.max("date")).alias("last_shift")))


def sched_flag(last_shift: Column, as_of: datetime | Column) -> Column:
    """'True' when the shift day at midnight is after the run's clock, else 'False'."""
    now = as_of if isinstance(as_of, Column) else C.as_timestamp(as_of)
    return F.when(C.truthy(last_shift.cast("timestamp_ntz") > now), "True").otherwise("False")


def scheduled_flag(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether each person with a standing shift has one after now, as text."""
    return latest_live_shift(p, rules).select("vanid", sched_flag(F.col("last_shift"), as_of).alias("sched_bool"))


def completed_total(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lifetime eligible completions per person, counting rows with a name."""
    return (p.where(F.col("vanid").isNotNull() & C.completed(rules))
            .groupBy("vanid").agg(F.count("name").alias("cnt_comp_tot")))


def flake_total(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lifetime declines and eligible no-shows per person, counting rows with a name."""
    return (p.where(F.col("vanid").isNotNull() & C.flaked(rules))
            .groupBy("vanid").agg(F.count("name").alias("cnt_flake")))


def daily_completions(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible completions per person and day; days without one have no row."""
    return (p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & C.completed(rules))
            .groupBy("vanid", "date").agg(F.count(F.lit(1)).alias("completions")))


def rolling_sum(daily: DataFrame, value: str, days: int) -> "F.Column":
    """Sum of ``value`` over the person's days in ``[date - (days - 1), date]``.

    A range frame over the day number: one pass over the sorted per-person-day
    rows instead of the pairwise range self-join it replaces."""
    w = (Window.partitionBy("vanid").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-(days - 1), 0))
    return F.sum(value).over(w)


def rolling_completions(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each person and completion day, completions in the trailing 14 and 30 days."""
    daily = daily_completions(p, rules)
    return daily.select(
        "vanid", "date",
        rolling_sum(daily, "completions", rules.short_window_days).alias("cnt_comp_14"),
        rolling_sum(daily, "completions", rules.long_window_days).alias("cnt_comp_30"))


def recent_completions(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible completions in the last 14 and 30 days, per person with one in 30."""
    t = C.today(as_of)
    in_short = C.truthy(C.trailing_window(F.col("date"), t, rules.short_window_days))
    return (p.where(F.col("vanid").isNotNull() & C.completed(rules)
                    & C.trailing_window(F.col("date"), t, rules.long_window_days))
            .groupBy("vanid")
            .agg(F.count_if(in_short).alias("comp_14"), F.count(F.lit(1)).alias("comp_30")))


def person_day_stats(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (vanid, date) holding every count the book needs.

    A single map-side combined hash aggregation over all sign-ups (only
    fixed-width counts, so no sort is needed); the book's person-level and
    rolling values are derived from this much smaller table."""
    t = C.today(as_of)
    named = F.col("name").isNotNull()
    comp = C.truthy(C.completed(rules))
    flk = C.truthy(C.flaked(rules))
    return p.groupBy("vanid", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(C.truthy(C.eligible(rules))).alias("n_base"),
        F.count_if(comp).alias("n_comp"),
        F.count_if(comp & named).alias("n_comp_named"),
        F.count_if(flk).alias("n_flake"),
        F.count_if(flk & named).alias("n_flake_named"),
        F.count_if(C.truthy(C.live(rules))).alias("n_live"),
    ).withColumns({
        "n_comp_14": F.when(C.truthy(C.trailing_window(F.col("date"), t, rules.short_window_days)),
                            F.col("n_comp")).otherwise(0),
        "n_comp_30": F.when(C.truthy(C.trailing_window(F.col("date"), t, rules.long_window_days)),
                            F.col("n_comp")).otherwise(0),
    })


def person_day_features(day_stats: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (vanid, date) with the person's lifetime values and the day's rolling counts.

    All windows share their partitions and order, so the per-person-day table is
    shuffled and sorted once.  NULL ids are dropped: they never match a person.  The
    latest recruiter is not included (see ``latest_field_recruiter``)."""
    person = (Window.partitionBy("vanid").orderBy(F.unix_date(F.col("date")))
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    has_comp = F.col("n_comp") > 0
    live_days = F.when(F.col("n_live") > 0, F.col("date"))
    undated_live = F.sum(F.when((F.col("n_live") > 0) & F.col("date").isNull(), 1).otherwise(0)).over(person)
    has_live = F.sum("n_live").over(person) > 0
    last_shift = F.when(undated_live == 0, F.max(live_days).over(person))
    comp_total = F.sum("n_comp").over(person)
    flake_total_ = F.sum("n_flake").over(person)
    dated = F.col("date").isNotNull() & has_comp
    return (day_stats.where(F.col("vanid").isNotNull())
            .select(
                "vanid", "date", "n_base", "n_rows",
                F.when(has_live, sched_flag(last_shift, as_of)).alias("sched_bool"),
                F.when(comp_total > 0, F.sum("n_comp_named").over(person)).alias("cnt_comp_tot"),
                F.when(flake_total_ > 0, F.sum("n_flake_named").over(person)).alias("cnt_flake"),
                F.when(dated, rolling_sum(day_stats, "n_comp", rules.short_window_days)).alias("cnt_comp_14"),
                F.when(dated, rolling_sum(day_stats, "n_comp", rules.long_window_days)).alias("cnt_comp_30"),
                F.sum("n_comp_14").over(person).alias("c14"),
                F.sum("n_comp_30").over(person).alias("c30"),
            ))
