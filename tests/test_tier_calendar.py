"""The calendar behind the tier history is not held in memory."""

from __future__ import annotations

from datetime import date

from shiftbook.operators import tiers
from shiftbook.schemas import PARTICIPANTS


def test_calendar_is_not_grouped(spark):
    df = tiers.tier_history(spark.createDataFrame([], PARTICIPANTS), date(2026, 9, 2), date(2026, 10, 1))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan[:plan.index("Generate")].split("Union")[0]
