"""Load jobs: read an export, validate, quarantine, replace the snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.schemas import ASSIGNMENTS
from shiftbook.session import join_path
from shiftbook.sources import sheets, snapshots


@dataclass(frozen=True)
class LoadResult:
    """Folders written by a load (each a new snapshot version)."""
    table: str
    quarantine: str


def _check_schema(df: DataFrame, expected) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"unexpected schema {got}; expected {want}")


def load_region_assignment(spark: SparkSession, source: DataFrame, out_root: str, delivery: str = "given") -> LoadResult:
    """Weekly load of the person-to-organizer export; the table's version names the ``delivery``.

    Rows with a NULL id are quarantined; every other row, repeats and multiple
    organizers per person included, becomes the new assignment snapshot."""
    _check_schema(source, ASSIGNMENTS)
    df = source
    table = snapshots.replace_table(df.where(F.col("vanid").isNotNull()), join_path(out_root, "region_assignment"), tag=delivery)
    quarantine = snapshots.replace_table(df.where(F.col("vanid").isNull()),
                                         join_path(out_root, "region_assignment_quarantine"))
    return LoadResult(table, quarantine)


def import_signup_sheet(spark: SparkSession, raw: DataFrame, out_root: str) -> LoadResult:
    """Parse the raw sheet rows; write accepted rows as a typed table and the
    rejected ones, with their reason, as the quarantine."""
    parsed = sheets.parse_sheet_rows(raw)
    table = snapshots.replace_table(sheets.accepted_rows(parsed), join_path(out_root, "signup_sheet_import"))
    quarantine = snapshots.replace_table(sheets.quarantined_rows(parsed),
                                         join_path(out_root, "signup_sheet_quarantine"))
    return LoadResult(table, quarantine)
