"""Fixed, nullable schemas of the inputs and of the tables the jobs write."""

from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

PARTICIPANTS = StructType([
    StructField("vanid", LongType()),
    StructField("event", StringType()),
    StructField("date", DateType()),
    StructField("time", StringType()),
    StructField("name", StringType()),
    StructField("phone", StringType()),
    StructField("cell_phone", StringType()),
    StructField("status", StringType()),
    StructField("role", StringType()),
    StructField("recruited_by", StringType()),
    StructField("signup_date", DateType()),
])
PARTICIPANT_COLUMNS = [f.name for f in PARTICIPANTS.fields]

ASSIGNMENTS = StructType([
    StructField("vanid", LongType()),
    StructField("organizer", StringType()),
    StructField("region", StringType()),
])

ASSIGNMENT_EXPORTS = StructType([StructField("exported_on", DateType()), *ASSIGNMENTS.fields])

OVERRIDES = StructType([
    StructField("organizer", StringType()),
    StructField("last_recruit", StringType()),
])

SHEET_ROWS = StructType([
    StructField("exported_at", TimestampNTZType()),
    StructField("sheet_row", LongType()),
    StructField("vanid", StringType()),
    StructField("event", StringType()),
    StructField("date", StringType()),
    StructField("time", StringType()),
    StructField("name", StringType()),
    StructField("phone", StringType()),
    StructField("cell_phone", StringType()),
    StructField("status", StringType()),
    StructField("role", StringType()),
    StructField("recruited_by", StringType()),
    StructField("signup_date", StringType()),
])
SHEET_TEXT_COLUMNS = [f.name for f in SHEET_ROWS.fields if f.name not in ("exported_at", "sheet_row")]

TABLE_SCHEMAS = {
    "event_participants": PARTICIPANTS,
    "region_assignment": ASSIGNMENTS,
    "region_assignment_exports": ASSIGNMENT_EXPORTS,
    "organizer_overrides": OVERRIDES,
    "signup_sheet_rows": SHEET_ROWS,
}

ENRICHED_COLUMNS = [
    "vanid", "date", "name", "last_name", "first_name", "phone", "cell_phone", "status",
    "recruited_by", "signup_date", "today14", "today30", "organizer", "last_recruit",
    "sched_bool", "cnt_comp_tot", "cnt_flake", "cnt_comp_14", "cnt_comp_30", "proper_organizer",
]
STATUS_COLUMNS = ENRICHED_COLUMNS + ["curr_status"]
BOOK_COLUMNS = STATUS_COLUMNS + ["myc_url"]
