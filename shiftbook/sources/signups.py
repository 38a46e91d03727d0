"""The stored sign-ups: the newest full export with all later sheet exports in it.

Under ``<home>`` there are two tables.  A full export replaces ``event_participants``
whole; sheet exports replace only the days of the shifts they change, unless those hold
much of the table.
``signup_sheets`` keeps every readable sheet row, so that a full export can be taken in
after sheets were merged: those pulled later than the export still count, the others
are known to it.
"""

from __future__ import annotations

from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.skew import skew_safe_join
from shiftbook.schemas import PARTICIPANTS, SHEET_ROWS
from shiftbook.session import join_path
from shiftbook.sources import day_tables, sheets, snapshots

TABLE, SHEETS = "event_participants", "signup_sheets"
_STAMP = "%Y%m%dT%H%M%S"
#: Share of the sign-ups above which changed days are not stored apart.  Putting a row into its day
#: moves about ten times the bytes that the row takes where it is stored.
_MUCH = 0.1
_SHEET_SCHEMA = PARTICIPANTS.fields + [SHEET_ROWS["exported_at"], SHEET_ROWS["sheet_row"]]


def export_in_use(spark: SparkSession, home: str) -> tuple[datetime, str] | None:
    """When the stored full export was pulled, and the delivery it came with."""
    names = day_tables.versions_in_use(spark, join_path(home, TABLE))
    if not names:
        return None
    stamp, delivery = names[0].rsplit("-", 2)[1:]
    return datetime.strptime(stamp, _STAMP), delivery


def delivery_of(spark: SparkSession, path: str) -> str:
    """A name for a delivered table that changes with its place, files, sizes and times."""
    fs, folder = snapshots.hadoop_fs(spark, path)
    status = fs.getFileStatus(folder)
    files = [status] if status.isFile() else [s for s in fs.listStatus(folder) if s.isFile()]
    found = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in files)
    return sha256("\n".join(found).encode()).hexdigest()[:16]


def take_in_export(spark: SparkSession, signups: DataFrame, home: str, pulled_at: datetime, delivery: str = "given") -> bool:
    """Replace the stored sign-ups by a full export pulled at ``pulled_at``, with the
    sheets pulled later merged in.  An export that is not newer than the one in use
    changes nothing; returns whether it was taken in."""
    current = export_in_use(spark, home)
    if current and (pulled_at < current[0] or (pulled_at == current[0] and delivery == current[1])):
        return False
    later = _stored_sheets(spark, home).where(F.col("exported_at") > F.lit(pulled_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    merged = sheets.merge_accepted_rows(signups, later)
    _write_whole(merged, home, pulled_at, delivery)
    return True


def _write_whole(signups: DataFrame, home: str, pulled_at: datetime, delivery: str) -> None:
    day_tables.write_whole(signups, join_path(home, TABLE), tag=f"{pulled_at.strftime(_STAMP)}-{delivery}")


def update(spark: SparkSession, signups: DataFrame, raw: DataFrame, home: str, pulled_at: datetime, delivery: str = "given") -> None:
    """Bring the stored sign-ups up to date with a full export, unless it is already in
    use or older, and with the sheet exports ``raw``."""
    update_parsed(spark, signups, _readable(raw), home, pulled_at, delivery)


def update_parsed(spark: SparkSession, signups: DataFrame, accepted: DataFrame, home: str, pulled_at: datetime, delivery: str = "given") -> None:
    """``update`` with sheet rows that were parsed and accepted already."""
    snapshots.replace_table(accepted, join_path(home, SHEETS))
    if not take_in_export(spark, signups, home, pulled_at, delivery):
        merge_sheets(spark, home)


def keep_sheets(raw: DataFrame, home: str) -> None:
    """Store readable sheet rows; ``merge_sheets`` or the next full export merges them."""
    snapshots.replace_table(_readable(raw), join_path(home, SHEETS))


def _readable(raw: DataFrame) -> DataFrame:
    """Rows to store.  Copies of a row stay, as merging takes one of them and finding them moves all rows."""
    return sheets.accepted_rows(sheets.parse_sheet_rows_stream(raw))


def merge_sheets(spark: SparkSession, home: str) -> set[date | None]:
    """Merge the sheet rows stored last into the sign-ups and return the shift days that
    they change.  The order in which exports arrive makes no difference, and
    merging one again changes nothing."""
    current = export_in_use(spark, home)
    if current is None:
        raise FileNotFoundError(f"no full export was taken in under {home}")
    key = F.struct(*sheets.SHIFT_KEY)
    later = F.col("exported_at") > F.lit(current[0].isoformat(sep=" ")).cast("timestamp_ntz")
    touched = snapshots.read_current(spark, join_path(home, SHEETS)).where(later).select(key.alias("_key")).distinct()
    # An earlier sheet may arrive late, so the touched shifts are judged by all sheets.
    known = _stored_sheets(spark, home).where(later).withColumn("_key", key)
    found = skew_safe_join(known, touched, ["_key"], "inner").drop("_key")
    # As many as there are calendar days.
    days = {r[0] for r in touched.select("_key.date").distinct().collect()}
    if days:
        stored, all_days = day_tables.read_days(spark, join_path(home, TABLE), PARTICIPANTS, days=days), stored_signups(spark, home)
        if stored.count() > _MUCH * all_days.count():
            _write_whole(sheets.merge_accepted_rows(all_days, found), home, *current)
        else:
            day_tables.write_days(sheets.upsert_signups(stored, sheets.latest_sheet_version(found)), join_path(home, TABLE), tag="sheets")
    return days


def stored_signups(spark: SparkSession, home: str) -> DataFrame:
    return day_tables.read_days(spark, join_path(home, TABLE), PARTICIPANTS)


def _stored_sheets(spark: SparkSession, home: str) -> DataFrame:
    root = join_path(home, SHEETS)
    paths = [join_path(root, name) for name in snapshots.list_versions(spark, root)]
    schema = type(PARTICIPANTS)(_SHEET_SCHEMA)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
