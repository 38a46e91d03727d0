"""Orderings of result tables and a repeatable preview.

Sorting is a range-partitioned global sort: only the returned frame and a
written export keep the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_person(df: DataFrame) -> DataFrame:
    """Ordered by person id, ascending."""
    return df.orderBy(F.col("vanid").asc_nulls_last())


def sort_by_person_day(df: DataFrame) -> DataFrame:
    """Ordered by person id, then shift day."""
    return df.orderBy(F.col("vanid").asc_nulls_last(), F.col("date").asc_nulls_last())


def sort_by_shift_day(df: DataFrame) -> DataFrame:
    """Ordered by shift day ascending, missing days last, then person id.  A hash
    of the row comes last, so one person's rows of a day can span several tasks."""
    return df.orderBy(F.col("date").asc_nulls_last(), F.col("vanid").asc_nulls_last(), F.xxhash64(*df.columns))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of all columns, so a preview is repeatable."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)
