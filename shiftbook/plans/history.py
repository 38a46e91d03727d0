"""What changed between exports: organizers over time and shifts over the mornings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.sources.sheets import SHIFT_KEY, accepted_rows, parse_sheet_rows


def _export_days(exports: DataFrame) -> DataFrame:
    """Each export day with its number and its neighbours (one row per export)."""
    order = Window.orderBy("exported_on")
    return exports.select("exported_on").distinct().withColumns({
        "number": F.row_number().over(order), "previous_export": F.lag("exported_on").over(order),
        "next_export": F.lead("exported_on").over(order)})


def _assigned(exports: DataFrame) -> DataFrame:
    """Distinct (export, person, organizer) where both are known."""
    return exports.where("vanid is not null and organizer is not null").select("exported_on", "vanid", "organizer").distinct()


def assignment_history(exports: DataFrame) -> DataFrame:
    """One row per person, organizer and unbroken run of exports that hold the pair.

    A period includes ``valid_from`` and ends before ``valid_to``, the first
    export without the pair; NULL if the newest export still holds it."""
    held = _assigned(exports).join(_export_days(exports), "exported_on")
    place = F.row_number().over(Window.partitionBy("vanid", "organizer").orderBy("number"))
    return (held.withColumn("run", F.col("number") - place).groupBy("vanid", "organizer", "run")
            .agg(F.min("exported_on").alias("valid_from"), F.max(F.struct("number", "next_export")).alias("last"),
                 F.count(F.lit(1)).alias("exports"))
            .select("vanid", "organizer", "valid_from", F.col("last.next_export").alias("valid_to"), "exports"))


def organizer_reassignments(exports: DataFrame) -> DataFrame:
    """People whose set of organizers differs from the export before, first
    assignments and removals included."""
    days = _export_days(exports)
    held = (_assigned(exports).groupBy("exported_on", "vanid")
            .agg(F.sort_array(F.collect_list("organizer")).alias("organizers")).join(days, "exported_on"))
    # Each set stands for its own export and, as the earlier state, for the next one.
    none = F.lit(None).cast("array<string>")
    states = held.select("exported_on", "vanid", none.alias("before"), F.col("organizers").alias("after")).unionByName(
        held.where("next_export is not null").select(F.col("next_export").alias("exported_on"), "vanid",
                                                     F.col("organizers").alias("before"), none.alias("after")))
    empty = F.array().cast("array<string>")
    return (states.groupBy("exported_on", "vanid")
            .agg(F.coalesce(F.max("before"), empty).alias("from_organizers"), F.coalesce(F.max("after"), empty).alias("to_organizers"))
            .where("from_organizers != to_organizers")
            .join(days.where("previous_export is not null").select("exported_on", "previous_export"), "exported_on")
            .select("exported_on", "vanid", "previous_export", "from_organizers", "to_organizers"))


def signup_change_log(p: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """What each sheet export changed: shifts that are ``new`` and shifts whose
    ``status`` moved since the latest earlier export, or else the sign-up table.

    Statuses that differ only in case or in blanks at the ends are equal."""
    key = F.struct(*SHIFT_KEY).alias("key")  # equal structs compare NULL fields as equal
    exported = (accepted_rows(parse_sheet_rows(sheet_rows)).groupBy("exported_at", key)
                .agg(F.max(F.struct("sheet_row", "status")).alias("row")))
    order = Window.partitionBy("key").orderBy("exported_at")
    exported = exported.select("exported_at", "key", F.col("row.status").alias("new_status"),
                               F.lag("row").over(order).alias("earlier"))
    known = p.groupBy(key).agg(F.max("status").alias("stored")).withColumn("is_stored", F.lit(True))
    in_export = F.col("earlier").isNotNull()
    old = F.when(in_export, F.col("earlier.status")).otherwise(F.col("stored"))
    is_new = ~in_export & F.col("is_stored").isNull()

    def plain(status: str):
        return F.lower(C.strip_edges(F.col(status)))

    return (skew_safe_join(exported, known, ["key"], "left").withColumn("old_status", old)
            .withColumn("change", F.when(is_new, "new").when(~plain("old_status").eqNullSafe(plain("new_status")), "status"))
            .where("change is not null")
            .select("exported_at", "key.*", "change", "old_status", "new_status"))


def confirmation_outcomes(p: DataFrame, sheet_rows: DataFrame, taken_at: datetime) -> DataFrame:
    """How shifts ended, by the last status they had before their day.

    ``taken_at`` is when the sign-up table was exported; it and every sheet export
    are snapshots.  Shifts without a status both before and after the day are
    left out.  Statuses are compared trimmed and in lower case."""
    columns = ["taken", "sheet_row", *SHIFT_KEY, "status"]
    sheets = accepted_rows(parse_sheet_rows(sheet_rows)).withColumn("taken", F.col("exported_at").cast("timestamp_ntz"))
    stored = p.withColumns({"taken": C.as_timestamp(taken_at), "sheet_row": F.lit(None).cast("long")})
    seen = (stored.select(columns).unionByName(sheets.select(columns)).where("vanid is not null and date is not null")
            .withColumn("status", F.lower(C.strip_edges(F.col("status")))))
    state, day = F.struct("taken", "sheet_row", "status"), F.to_date("taken")
    shifts = (seen.groupBy(F.struct(*SHIFT_KEY).alias("key"))
              .agg(F.max(F.when(day < F.col("date"), state)).alias("before"), F.max(F.when(day > F.col("date"), state)).alias("after"))
              .select(F.col("before.status").alias("status_before"), F.col("after.status").alias("final"))
              .where("status_before is not null and final is not null"))
    return (shifts.groupBy("status_before")
            .agg(F.count(F.lit(1)).alias("shifts"), F.count_if(F.col("final") == "completed").alias("completed"),
                 F.count_if(F.col("final").isin("no show", "declined")).alias("flaked"))
            .withColumn("completion_rate", F.col("completed").cast("double") / F.col("shifts")))


def handover_outcomes(p: DataFrame, exports: DataFrame, as_of: datetime, days: int = 28, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many people who were active before an export still were after it, by their
    organizer in the export before and in this one; equal names are people who stayed.

    Counted are people with one organizer in both exports.  Active means a completed shift
    in the ``days`` before the export's day, or from that day on; exports too young for that are left out."""
    one = (_assigned(exports).groupBy("exported_on", "vanid").agg(F.min("organizer").alias("organizer"), F.max("organizer").alias("other"))
           .where("organizer = other").drop("other"))
    before = one.select(F.col("exported_on").alias("previous_export"), "vanid", F.col("organizer").alias("from_organizer"))
    due = _export_days(exports).where(F.col("exported_on") <= F.date_sub(C.today(as_of), days)).select("exported_on", "previous_export")
    # A person has at most one entry for each calendar day.
    done = p.where(C.completed(rules) & F.col("vanid").isNotNull() & F.col("date").isNotNull()).groupBy("vanid").agg(F.collect_set("date").alias("done"))
    export = F.col("exported_on")

    def active(first: Column, last: Column) -> Column:
        return C.truthy(F.exists("done", lambda d: d.between(first, last)))

    people = (one.join(due, "exported_on").join(before, ["vanid", "previous_export"]).join(done, "vanid", "left")
              .select(export, "from_organizer", F.col("organizer").alias("to_organizer"),
                      active(F.date_sub(export, days), F.date_sub(export, 1)).alias("was"), active(export, F.date_add(export, days - 1)).alias("still")))
    return (people.groupBy("exported_on", "from_organizer", "to_organizer")
            .agg(F.count(F.lit(1)).alias("people"), F.count_if("was").alias("active_before"), F.count_if(F.col("was") & F.col("still")).alias("still_active"))
            .withColumn("kept_rate", F.when(F.col("active_before") > 0, F.col("still_active") / F.col("active_before"))))
