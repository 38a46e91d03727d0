"""Shared fixtures: a local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets (and ``odd``, a small set with NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shiftbook.session import build_session

INPUT_TABLES = ["event_participants", "region_assignment", "organizer_overrides", "signup_sheet_rows"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shiftbook-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per input table of ``tables_dir``."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shiftbook-test-")
