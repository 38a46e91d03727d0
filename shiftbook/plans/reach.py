"""Distinct active volunteers of any period, from one stored sketch for each shift day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.sources import snapshots

#: 2 ** 12 registers: a standard error of 1.6%, and 4 KB at most for each day.
LOG_REGISTERS = 12


def day_sketches(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(date, people): for each day with sign-ups, a sketch of who completed a shift."""
    person = F.when(C.truthy(C.completed(rules)), F.col("vanid"))
    return p.where(F.col("date").isNotNull()).groupBy("date").agg(F.hll_sketch_agg(person, LOG_REGISTERS).alias("people"))


def store_days(spark: SparkSession, sketches: DataFrame, root: str) -> None:
    """Add days to the stored sketches; a day that is there already is replaced."""
    if snapshots.list_versions(spark, root):
        sketches = snapshots.read_current(spark, root).join(sketches.select("date"), "date", "left_anti").unionByName(sketches)
    snapshots.replace_table(sketches.coalesce(1), root)  # a row for each calendar day


def months(first: date, last: date) -> list[tuple[date, date]]:
    """Every period from the first day of a month to the last day of the same or a later one."""
    starts, day = [], first.replace(day=1)
    while day <= last:
        starts.append(day)
        day = (day + timedelta(days=32)).replace(day=1)
    ends = [d - timedelta(days=1) for d in [*starts[1:], day]]
    return [(start, end) for i, start in enumerate(starts) for end in ends[i:]]


def active_in_periods(spark: SparkSession, root: str, periods: list[tuple[date, date]]) -> DataFrame:
    """(first_day, last_day, approx_volunteers) for each distinct period, answered from the
    stored sketches alone.  Both days belong to the period."""
    asked = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = asked.where("first_day <= last_day").withColumn("date", F.explode(F.sequence("first_day", "last_day")))
    found = (days.join(snapshots.read_current(spark, root), "date").groupBy("first_day", "last_day")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n")))
    return asked.join(found, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("n", F.lit(0)).alias("approx_volunteers"))
