"""Approximate counts that stay cheap on the full history.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles): each task builds a small sketch and
only sketches are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import columns as C


def approx_weekly_reach(p: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct volunteers per recruiter and week (Monday start)."""
    rows = p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & F.col("recruited_by").isNotNull())
    return (rows.groupBy("recruited_by", C.week_start(F.col("date")).alias("week"))
            .agg(F.approx_count_distinct("vanid", relative_sd).alias("approx_people"))
            .withColumn("approx_people", F.greatest(F.col("approx_people"), F.lit(1)).cast("long")))


def approx_shift_quantiles(p: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of sign-ups per person (rank error about 1/accuracy)."""
    per_person = p.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(F.count(F.lit(1)).alias("n"))
    qs = list(quantiles)
    values = per_person.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                                F.col("v").alias("shifts"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.shifts").cast("long").alias("shifts"))
