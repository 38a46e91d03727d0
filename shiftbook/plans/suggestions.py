"""Which coming shifts to offer each volunteer.

How likely a person takes a shift is estimated as the share of its role among the
person's sign-ups so far, times the share of the shift among the open ones of its role.  The
first share leans toward that of all people, so one past shift is no certainty; the
second follows how often people signed up for that event, time and role before.

People and shifts are never paired in full.  For a role that a person never took, the order
of shifts is the same for everybody.  So the best shifts of a person are among the best of
each role that the person took and the best for a newcomer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules

_SHIFT = ["event", "date", "time", "role"]
#: Sign-ups of an average person that are added to everyone's own.
_LEANING = 2.0


def open_shifts(p: DataFrame, as_of: datetime, days: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(event, date, time, role, in_role, for_newcomer): eligible shifts of the coming
    ``days`` days with their share in their role and in all open shifts."""
    today = C.today(as_of)
    eligible = p.where(C.eligible(rules))
    coming = (eligible.where(F.col("date").between(F.date_add(today, 1), F.date_add(today, days)) & F.col("time").isNotNull())
              .select(*_SHIFT).distinct())
    taken = eligible.where(F.col("signup_date") < today).groupBy("event", "time", "role").agg(F.count(F.lit(1)).alias("taken"))
    rated = coming.join(taken, ["event", "time", "role"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)) + 1)
    # A few rows: roles with what was ever taken of them, and with what is open.
    roles = (taken.groupBy("role").agg(F.sum("taken").alias("of_role"))
             .join(rated.groupBy("role").agg(F.sum("taken").alias("open")), "role", "right"))
    total = taken.agg(F.greatest(F.sum("taken"), F.lit(1)).alias("of_all"))
    share = F.coalesce(F.col("of_role") / F.col("of_all"), F.lit(0.0))
    shares = roles.join(F.broadcast(total)).select("role", "open", share.alias("role_share"))  # one total
    return (rated.join(F.broadcast(shares), "role").withColumn("in_role", F.col("taken") / F.col("open"))
            .select(*_SHIFT, "in_role", (F.col("in_role") * F.col("role_share")).alias("for_newcomer")))


def _best(shifts: DataFrame, by: str, n: int, *within: str) -> DataFrame:
    """The ``n`` best shifts as an array, for each value of ``within``."""
    order = [F.desc(by), "date", "time", "event", "role"]
    # Each of many parts gives its own best first, so that no task has to sort all shifts.
    part = F.pmod(F.xxhash64(*_SHIFT), F.lit(64))
    few = shifts.withColumn("_part", part).withColumn("_n", F.row_number().over(Window.partitionBy(*within, "_part").orderBy(*order))).where(F.col("_n") <= n)
    few = few.withColumn("_n", F.row_number().over(Window.partitionBy(*within, F.lit(0)).orderBy(*order))).where(F.col("_n") <= n)
    return few.groupBy(*within).agg(F.collect_list(F.struct(*_SHIFT, "in_role", "for_newcomer")).alias("best"))


def shift_suggestions(p: DataFrame, people: DataFrame, as_of: datetime, days: int = 14, suggestions: int = 3,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(vanid, suggestion_rank, event, date, time, role): for each of ``people`` (distinct
    ``vanid``) the open shifts most likely to be accepted, the likeliest first.  Only
    sign-ups entered before today are learned from.  Equal chances go by day, time and event."""
    shifts = open_shifts(p, as_of, days, rules).checkpoint()
    past = p.where(C.eligible(rules) & (F.col("signup_date") < C.today(as_of)) & F.col("vanid").isNotNull())
    took = skew_safe_join(past.groupBy("vanid", "role").agg(F.count(F.lit(1)).alias("taken")), people, ["vanid"], "inner")
    # The best for a newcomer are listed under the empty role, which everybody is given.
    best = _best(shifts, "in_role", suggestions, "role").unionByName(
        _best(shifts.withColumn("anyone", F.lit("")), "for_newcomer", suggestions, "anyone").withColumnRenamed("anyone", "role"))
    best = best.groupBy("role").agg(F.flatten(F.collect_list("best")).alias("best"))
    asked = took.unionByName(people.select("vanid", F.lit("").alias("role"), F.lit(0).cast("long").alias("taken")))

    def chance(shift: Column) -> Column:
        return shift["in_role"] * F.col("taken") + shift["for_newcomer"] * _LEANING

    def ranked(shift: Column) -> Column:
        return F.struct((-chance(shift)).alias("chance"), shift["date"].alias("date"), shift["time"].alias("time"),
                        shift["event"].alias("event"), shift["role"].alias("role"))

    # A person has a few shifts for each role taken.
    listed = (asked.join(best, "role").select("vanid", F.transform("best", ranked).alias("best"))
              .groupBy("vanid").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("best")))
    different = F.array_distinct(F.transform("best", lambda s: F.struct(*[s[c].alias(c) for c in _SHIFT])))
    return (listed.select("vanid", F.posexplode(F.slice(different, 1, suggestions)).alias("at", "shift"))
            .select("vanid", (F.col("at") + 1).alias("suggestion_rank"), "shift.*"))
