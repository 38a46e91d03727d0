"""Readers for the input tables.

Every input is read with a fixed schema, so a file whose columns drift fails at
read time instead of producing silently wrong counts.  ``tables_dir`` holds one
Parquet dataset per table, named ``<table>.parquet``, or is ``catalog:<schema>`` for
tables and views of the session's catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook import schemas
from shiftbook.session import join_path, size_tasks
from shiftbook.sources.snapshots import hadoop_fs

PARTICIPANTS = "event_participants"
ASSIGNMENTS = "region_assignment"
ASSIGNMENT_EXPORTS = "region_assignment_exports"
OVERRIDES = "organizer_overrides"
SHEET_ROWS = "signup_sheet_rows"
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet in schema order; a missing, renamed or retyped column is an error."""
    fs, found = hadoop_fs(spark, path)
    size_tasks(spark, fs.getContentSummary(found).getLength())
    return checked(spark.read.parquet(path), schema, path)


def checked(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """``df`` in schema order; a missing, renamed or retyped column is an error."""
    found = dict(df.dtypes)
    drift = [f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}" for f in schema.fields
             if _kind(found.get(f.name)) != _kind(f.dataType.simpleString())]
    if drift:
        raise ValueError(f"unexpected columns in {source}: {'; '.join(drift)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _kind(type_name: str | None) -> str | None:
    return "timestamp" if type_name == "timestamp_ntz" else type_name


#: Stands for an unquoted empty cell while a file is read; no export has such a text.
_NO_CELL = "\x00no cell\x00"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export (a file or a folder) by the column names in its header.

    An unquoted empty cell is NULL, a quoted one empty text.  Cells keep blanks at both ends,
    commas, backslashes and line breaks; quotes in a cell are doubled.  Days are
    yyyy-MM-dd.  Columns may come in any order, the same in all files, and others may be
    among them.  A missing column, a file with another header, or a number or day that
    can't be read is an error."""
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "nullValue": _NO_CELL, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    header = spark.read.options(**options).csv(path).schema  # all text, in the order of the first file
    missing = [f.name for f in schema.fields if f.name not in header.names]
    if missing:
        raise ValueError(f"columns missing in {path}: {', '.join(missing)}")
    df = spark.read.schema(header).options(enforceSchema=False, **options).csv(path)
    return df.select([_typed(f.name, f.dataType.simpleString()).alias(f.name) for f in schema.fields])


def _typed(name: str, kind: str) -> Column:
    cell = F.col(f"`{name}`")
    if kind == "string":
        return cell
    value = cell.try_cast(kind)
    if kind == "date":  # a cast would also take shorter forms
        value = F.when(cell.rlike(r"^\d{4}-\d{2}-\d{2}$"), value)
    problem = F.raise_error(F.concat(F.lit(f"{name} is no {kind}: "), cell)).cast(kind)
    return F.when(cell.isNull() | (cell == ""), F.lit(None).cast(kind)).when(value.isNull(), problem).otherwise(value)


def load_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Input table ``name`` from ``tables_dir``: ``<name>.parquet``, or with
    ``fmt="csv"`` a CSV export ``<name>.csv`` (file or folder) with a header.  With
    ``catalog:<schema>`` instead of a folder it is the table or view ``<schema>.<name>``."""
    schema = schemas.TABLE_SCHEMAS[name]
    if tables_dir.startswith(CATALOG):
        return scan_table(spark, f"{tables_dir[len(CATALOG):]}.{name}", schema)
    if fmt == "csv":
        return read_csv(spark, join_path(tables_dir, f"{name}.csv"), schema)
    if fmt != "parquet":
        raise ValueError(f"unsupported input format {fmt!r}")
    return read_parquet(spark, table_path(tables_dir, name), schema)


def load_participants(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The sign-up list: one row per shift sign-up, past or future."""
    return load_table(spark, tables_dir, PARTICIPANTS, fmt)


def load_assignments(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Person to turf organizer (and region)."""
    return load_table(spark, tables_dir, ASSIGNMENTS, fmt)


def load_overrides(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """(organizer, last_recruit) pairs where the recruiter beats the turf organizer."""
    return load_table(spark, tables_dir, OVERRIDES, fmt)


def load_sheet_rows(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows of the daily sheet exports, all cells as text."""
    return load_table(spark, tables_dir, SHEET_ROWS, fmt)


def scan_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """A table or view of the session's catalog, its columns checked like a file's."""
    return checked(spark.table(name), schema, name)


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Let the view ``name`` show the Parquet files of ``path``.  The view is replaced in
    one step: a query sees the old files or the new ones."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
