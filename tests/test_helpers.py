"""Small operators: attach joins, sorts, preview, projection."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftbook import jobs
from shiftbook.functions import columns as C
from shiftbook.operators import filters, sorting


def test_sorts_and_preview(spark, small_dir):
    p = jobs._p(spark, small_dir)
    days = [r.date for r in sorting.sort_by_shift_day(p).select("date").collect()]
    dated = [d for d in days if d is not None]
    assert dated == sorted(dated) and all(d is None for d in days[len(dated):])
    ids = [r.vanid for r in sorting.sort_by_person(p).select("vanid").collect() if r.vanid is not None]
    assert ids == sorted(ids)
    first = sorting.preview(p).collect()
    assert len(first) == 5 and first == sorting.preview(p.repartition(7)).collect()


def test_project_signups(spark, small_dir):
    p = jobs._p(spark, small_dir)
    out = filters.project_signups(p, ["vanid", "name"], last_name=C.split_last_name())
    assert out.columns == ["vanid", "name", "last_name"]
    assert out.where(F.col("name").contains(",") & ~F.col("name").startswith(F.col("last_name"))).count() == 0
