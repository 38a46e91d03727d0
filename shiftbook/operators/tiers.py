"""Activity tiers: now, on every day of a period, and between two days."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.features import rolling_sum
from shiftbook.rules import DEFAULT_RULES, Rules


def _window_counts(p: DataFrame, end, rules: Rules, prefix: str = "c") -> list:
    in_short = C.truthy(C.trailing_window(F.col("date"), end, rules.short_window_days))
    in_long = C.truthy(C.trailing_window(F.col("date"), end, rules.long_window_days))
    comp = C.truthy(C.completed(rules))
    return [F.count_if(comp & in_short).alias(f"{prefix}14"), F.count_if(comp & in_long).alias(f"{prefix}30")]


def activity_tier(p: DataFrame, a: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each engaged person's current tier as the book assigns it.

    In compat mode the person's completions are multiplied by their number of
    assignment rows (or 1), as in the book's duplicated rows, and no completion
    in 14 days means ``drop_off``.  Documented mode ignores assignments."""
    people = (p.where(F.col("vanid").isNotNull() & C.eligible(rules))
              .groupBy("vanid").agg(*_window_counts(p, C.today(as_of), rules)))
    if rules.is_documented:
        return people.select("vanid", C.tier(F.col("c14"), F.col("c30"), rules).alias("curr_status"))
    k = a.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(F.count(F.lit(1)).alias("k"))
    mult = F.coalesce(F.col("k"), F.lit(1))
    return (people.join(k, "vanid", "left")
            .select("vanid", C.tier(F.col("c14") * mult, F.col("c30") * mult, rules).alias("curr_status")))


def activity_tier_documented(p: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each engaged person's tier by the documented ladder; assignments play no part."""
    return activity_tier(p, None, as_of, rules.documented())


def tier_on_days(p: DataFrame, days: dict[str, date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Documented tier of each engaged person on each named day (one column per name)."""
    aggs = []
    for name, day in days.items():
        aggs += _window_counts(p, C.as_date(day), rules, prefix=f"_{name}_")
    people = p.where(F.col("vanid").isNotNull() & C.eligible(rules)).groupBy("vanid").agg(*aggs)
    return people.select("vanid", *[
        C.tier(F.col(f"_{n}_14"), F.col(f"_{n}_30"), rules, compat=False).alias(n) for n in days])


def tier_transitions(spark: SparkSession, p: DataFrame, from_day: date, to_day: date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People moving between each pair of tiers from one day to another; all 16 pairs."""
    moved = (tier_on_days(p, {"from_tier": from_day, "to_tier": to_day}, rules)
             .groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("people")))
    pairs = spark.createDataFrame([(f, t) for f in rules.tiers for t in rules.tiers],
                                  "from_tier string, to_tier string")
    return (F.broadcast(pairs).join(moved, ["from_tier", "to_tier"], "left")
            .select("from_tier", "to_tier", F.coalesce("people", F.lit(0)).cast("long").alias("people")))


def tier_history(p: DataFrame, start: date, end: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each engaged person's documented tier on every day from ``start`` to ``end``.

    Every person gets a dense calendar (``sequence`` + ``explode``) reaching back
    far enough to fill the first day's 30-day window; completion counts are
    unioned in as one row per person-day and summed over range frames.  Those take in
    all rows of a day, so the calendar is never grouped, which would hold it in memory."""
    lead = rules.long_window_days - 1
    first = F.date_sub(C.as_date(start), lead)
    last = C.as_date(end)
    people = p.where(F.col("vanid").isNotNull() & C.eligible(rules)).select("vanid").distinct()
    grid = people.select("vanid", F.explode(F.sequence(first, last)).alias("date"),
                         F.lit(0).cast("long").alias("n"), F.lit(True).alias("listed"))
    comps = (p.where(F.col("vanid").isNotNull() & C.completed(rules) & F.col("date").between(first, last))
             .groupBy("vanid", "date").agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("listed")))
    daily = grid.unionByName(comps)
    counted = daily.select(
        "vanid", "date", "listed",
        rolling_sum(daily, "n", rules.short_window_days).alias("c14"),
        rolling_sum(daily, "n", rules.long_window_days).alias("c30"))
    return (counted.where(F.col("listed") & (F.col("date") >= C.as_date(start)))
            .select("vanid", F.col("date").alias("day"), "c14", "c30",
                    C.tier(F.col("c14"), F.col("c30"), rules, compat=False).alias("tier")))
