"""Turf organizer, responsible organizer and the override pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.features import latest_field_recruiter
from shiftbook.rules import DEFAULT_RULES, Rules


def turf_assignments(a: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(vanid, organizer, k) rows to join onto a person's rows.

    Compat mode keeps every assignment row, repeats included, and ``k`` is the
    person's number of rows: the book multiplies its rows, and its tier counts,
    by it.  Documented mode keeps one row per person, the smallest organizer
    name, with ``k`` = 1."""
    a = a.where(F.col("vanid").isNotNull())
    counts = a.groupBy("vanid").agg(F.count(F.lit(1)).alias("k"))
    if rules.is_documented:
        return a.groupBy("vanid").agg(F.min("organizer").alias("organizer"), F.lit(1).cast("long").alias("k"))
    return a.select("vanid", "organizer").join(counts, "vanid")


def distinct_overrides(overrides: DataFrame) -> DataFrame:
    """Override pairs without repeats."""
    return overrides.select("organizer", "last_recruit").distinct()


def resolve_proper_organizer(df: DataFrame, overrides: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``proper_organizer``: the recruiter for an override pair, else the turf
    organizer, else the last recruiter, else 'Not Assigned'.  Pairs match exactly;
    NULL never matches."""
    ov = distinct_overrides(overrides).select(F.col("organizer").alias("_ov_org"),
                                              F.col("last_recruit").alias("_ov_rec"))
    cond = (F.col("organizer") == F.col("_ov_org")) & (F.col("last_recruit") == F.col("_ov_rec"))
    joined = df.join(ov, cond, "left")
    proper = (F.when(F.col("_ov_org").isNotNull(), F.col("last_recruit"))
              .when(F.col("organizer").isNotNull(), F.col("organizer"))
              .when(F.col("last_recruit").isNotNull(), F.col("last_recruit"))
              .otherwise(F.lit(rules.not_assigned)))
    return joined.withColumn("proper_organizer", proper).drop("_ov_org", "_ov_rec")


def engaged_people(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct non-NULL ids with at least one eligible sign-up."""
    return p.where(F.col("vanid").isNotNull() & C.eligible(rules)).select("vanid").distinct()


def proper_organizer(p: DataFrame, a: DataFrame, overrides: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Responsible organizer of each engaged person, one row per distinct turf
    organizer value (NULL included; organizer NULL when unassigned)."""
    orgs = a.where(F.col("vanid").isNotNull()).select("vanid", "organizer").distinct()
    people = engaged_people(p, rules)
    df = (people.join(orgs, "vanid", "left")
          .join(latest_field_recruiter(p, rules), "vanid", "left"))
    return resolve_proper_organizer(df, overrides, rules).select(
        "vanid", "organizer", "last_recruit", "proper_organizer")
