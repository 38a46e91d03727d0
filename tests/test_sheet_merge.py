"""Merging sheets moves only the sign-ups that they may change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftbook.rules import EXPORT_PULLED_AT
from shiftbook.schemas import PARTICIPANT_COLUMNS
from shiftbook.sources import signups
from tests.helpers import rows_of


def _signups(spark, n):
    """Made-up sign-ups, some without an id, day or time."""
    i = F.col("id")
    made = {"vanid": F.when(i % 7 > 0, i % 50), "event": F.lit("Canvass"), "date": F.when(i % 5 > 0, F.date_add(F.lit("2026-10-01"), (i % 40).cast("int"))),
            "time": F.when(i % 3 > 0, "09:00"), "signup_date": F.lit("2026-09-01").cast("date")}
    return spark.range(n).select(*[made.get(c, F.concat(F.lit(c), i.cast("string"))).alias(c) for c in PARTICIPANT_COLUMNS])


def test_export_without_sheets_is_stored_as_it_comes(spark, scratch):
    p = _signups(spark, 300)
    signups.take_in_export(spark, p, scratch, EXPORT_PULLED_AT)
    assert rows_of(signups.stored_signups(spark, scratch).collect()) == rows_of(p.collect())
