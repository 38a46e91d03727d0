"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from shiftbook import jobs
from shiftbook.sql import reference_sql
from tests.conftest import duck
from tests.helpers import rows_of

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of(getattr(jobs, name)(spark, odd_dir).collect())
    want = rows_of(duck(odd_dir).execute(SQL[name]).fetchall())
    assert got == want
