"""How many people on each day's call lists took a shift soon after.

The call lists of a whole period come from one pass over the sign-ups: what is known
of a person only changes on days after a sign-up was entered, so each person has a
few dated states, and each state holds until the next.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.organizer import resolve_proper_organizer
from shiftbook.rules import DEFAULT_RULES, Rules


def _person_states(p: DataFrame, first: date, last: date, rules: Rules) -> DataFrame:
    """(vanid, since, until, eligible, undated, last_shift, last_recruit): what the
    sign-ups entered before each day say, for runs of days with the same sign-ups."""
    live = C.truthy(C.live(rules))
    changes = (p.where(F.col("vanid").isNotNull() & (F.col("signup_date") < F.lit(last)))
               .groupBy("vanid", F.greatest(F.date_add("signup_date", 1), F.lit(first)).alias("since"))
               .agg(F.count_if(C.truthy(C.eligible(rules))).alias("eligible"),
                    F.count_if(live & F.col("date").isNull()).alias("undated"),
                    F.max(F.when(live, F.col("date"))).alias("last_shift"),
                    F.max(F.when(C.truthy(C.recruited(rules)), C.latest_key(F.col("recruited_by")))).alias("recruit")))
    # At most one row for each person and day of the period.
    days = Window.partitionBy("vanid").orderBy("since")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "vanid", "since", F.coalesce(F.date_sub(F.lead("since").over(days), 1), F.lit(last)).alias("until"),
        F.sum("eligible").over(so_far).alias("eligible"), F.sum("undated").over(so_far).alias("undated"),
        F.max("last_shift").over(so_far).alias("last_shift"), F.max("recruit").over(so_far)["v"].alias("last_recruit"))


def _took_shift(p: DataFrame, first: date, last: date, follow_days: int, rules: Rules) -> DataFrame:
    """(vanid, day): people who, within ``follow_days`` from that day, signed up for a shift after it."""
    latest = (p.where(F.col("vanid").isNotNull() & C.live(rules) & (F.col("signup_date") >= F.lit(first)))
              .groupBy("vanid", "signup_date").agg(F.max("date").alias("date")))
    start = F.greatest(F.lit(first), F.date_sub("signup_date", follow_days - 1))
    end = F.least(F.lit(last), F.col("signup_date"), F.date_sub("date", 1))
    return (latest.where(F.col("date").isNotNull()).select("vanid", start.alias("start"), end.alias("end")).where("start <= end")
            .select("vanid", F.explode(F.sequence("start", "end")).alias("day")).distinct())


def organizer_call_progress(p: DataFrame, a: DataFrame, overrides: DataFrame, first: date, last: date, follow_days: int = 14,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per responsible organizer and day from ``first`` to ``last``: people ``listed`` on
    the call list that morning, and how many of them ``took_shift``."""
    orgs = a.where(F.col("vanid").isNotNull()).select("vanid", "organizer").distinct()
    states = resolve_proper_organizer(_person_states(p, first, last, rules).where("eligible > 0").join(orgs, "vanid", "left"), overrides, rules)
    scheduled = C.truthy((F.col("undated") == 0) & (F.col("last_shift") > F.col("day")))
    listed = (states.withColumn("day", F.explode(F.sequence("since", "until"))).where(~scheduled)
              .select("proper_organizer", "vanid", "day").distinct())
    took = _took_shift(p, first, last, follow_days, rules).withColumn("took", F.lit(True))
    return (listed.join(took, ["vanid", "day"], "left").groupBy("proper_organizer", "day")
            .agg(F.count(F.lit(1)).alias("listed"), F.count_if(F.col("took")).alias("took_shift")))
