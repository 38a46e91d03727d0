"""Versioned table snapshots and the CSV export.

"Replace the table whole" is done without deleting anything: every write goes
to a new version folder ``<root>/v=<utc stamp>-<id>`` and readers take the
newest version that finished (has Spark's ``_SUCCESS`` marker).  A failed or
half-written run is therefore never visible, a re-run simply adds a newer
version, and retention of old versions is left to the storage's lifecycle rules.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shiftbook.session import join_path

_VERSION_PREFIX = "v="
#: Of stored Parquet files.  It makes them smaller than Spark's default does.
COMPRESSION = "zstd"


def new_version(tag: str | None = None) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    suffix = f"-{tag}" if tag else ""
    return f"{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}{suffix}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Finished versions under ``root``, oldest first."""
    fs, hroot = hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = list_versions(spark, root)
    return join_path(root, versions[-1]) if versions else None


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", tag: str | None = None, **options) -> str:
    """Write ``df`` as the new current version of the table at ``root``.

    ``tag`` is appended to the version folder's name (for a small piece of
    metadata readers need before reading).  Returns the version folder.
    Nothing under ``root`` is removed."""
    path = join_path(root, new_version(tag))
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "parquet":
        options = {"compression": COMPRESSION, **options}
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """The newest finished version of the table at ``root``."""
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no finished version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


CSV_EXPORT_OPTIONS = {
    "header": "true",
    # Keep blanks inside cells: a first name keeps its leading space.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # NULL is an empty cell and an empty text a quoted one; quotes are doubled.
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}


#: A CSV file with line breaks in its cells is read by one task, so files stay this short.
CSV_FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, root: str) -> str:
    """Export a sorted DataFrame as a folder of gzipped CSV files in a new version.

    Sorting with ``orderBy`` range-partitions the rows, so the part files, read
    in name order, hold the rows in sort order."""
    return replace_table(df, root, fmt="csv", compression="gzip", maxRecordsPerFile=CSV_FILE_ROWS, **CSV_EXPORT_OPTIONS)
