"""Tables of which single days can be replaced.

A table is written whole as its rows come, since ordering them by day would move all of
them.  A later write holds just the days that changed, in one folder for each.
Readers take each day from the newest write that has it.  Replacing a day therefore
writes that day only, and nothing that is there is touched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shiftbook.session import join_path
from shiftbook.sources import snapshots

_FOLDER = "stored_day"
_WHOLE = "whole"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's name for the folder of NULL


def write_whole(df: DataFrame, root: str, tag: str = "") -> str:
    """Replace the table by ``df``; returns the new version folder, whose name ends in ``tag``."""
    path = join_path(root, snapshots.new_version(f"{_WHOLE}-{tag}"))
    df.write.mode("errorifexists").parquet(path, compression=snapshots.COMPRESSION)
    return path


def write_days(df: DataFrame, root: str, day_col: str = "date", tag: str = "") -> str:
    """Replace the days that ``df`` has, whose partitions hold ranges of days; returns the
    new version folder."""
    path = join_path(root, snapshots.new_version(f"days-{tag}"))
    (df.withColumn(_FOLDER, F.col(day_col))
     .write.mode("errorifexists").partitionBy(_FOLDER).parquet(path, compression=snapshots.COMPRESSION))
    return path


def versions_in_use(spark: SparkSession, root: str) -> list[str]:
    """The last whole version and the later ones, oldest first; empty without a whole one."""
    names = snapshots.list_versions(spark, root)
    whole = [i for i, name in enumerate(names) if f"-{_WHOLE}-" in name]
    return names[whole[-1]:] if whole else []


def _among(day: Column, days: set[date | None]) -> Column:
    """Whether the day is one of ``days``, never NULL and in a form that reaches the scan."""
    dated = sorted(d for d in days if d is not None)
    found = day.isNotNull() & day.isin(dated) if dated else F.lit(False)
    return found | day.isNull() if None in days else found


def read_days(spark: SparkSession, root: str, schema: StructType, day_col: str = "date", days: set[date | None] | None = None) -> DataFrame:
    """The table as it is now, or only the given days of it (None: rows without a day)."""
    names = versions_in_use(spark, root)
    if not names:
        raise FileNotFoundError(f"no finished version under {root}")
    later = {name: _days_in(spark, join_path(root, name)) for name in names[1:]}
    newest = {day: name for name, held in later.items() for day in held}
    table = spark.read.schema(schema).parquet(join_path(root, names[0]))
    day = F.col(day_col)
    if newest:
        table = table.where(~_among(day, set(newest)))
    for name in names[1:]:
        held = {d for d, version in newest.items() if version == name and (days is None or d in days)}
        if held:
            part = spark.read.schema(StructType([*schema.fields, StructField(_FOLDER, DateType())])).parquet(join_path(root, name))
            table = table.unionByName(part.where(_among(F.col(_FOLDER), held)).drop(_FOLDER))
    return table if days is None else table.where(_among(day, days))


def _days_in(spark: SparkSession, path: str) -> list[date | None]:
    """The days of a version, from the names of its folders."""
    fs, folder = snapshots.hadoop_fs(spark, path)
    names = [status.getPath().getName().partition("=")[2] for status in fs.listStatus(folder) if status.isDirectory()]
    return [None if name == _NO_DAY else date.fromisoformat(name) for name in names if name]
