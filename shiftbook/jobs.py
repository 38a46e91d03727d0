"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per input table
(``event_participants``, ``region_assignment``, ``organizer_overrides``,
``signup_sheet_rows``), or is ``catalog:<schema>``.  The clock defaults to the morning export the data
describes (``SNAPSHOT_AS_OF``); pass ``as_of`` for any other run.  Jobs that
write tables put them under ``out_root`` or the folder that the setting
``spark.shiftbook.home`` names, where each table and stream has one fixed place:
a later run replaces the table or resumes the stream.  Jobs then read the sign-ups
and assignments loaded there, unless ``tables_dir`` has got a newer export since.
Without either they write to a fresh folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.functions import columns as C

from shiftbook.operators import features, filters, sorting
from shiftbook.operators import organizer as organizer_ops
from shiftbook.operators import tiers as tier_ops
from shiftbook.plans import (activity, book, call_progress, clusters, history, models, quality, reach, refresh, reports, roster_history as rosters,
                             scrubbing, sketches, suggestions as offers, turnout)
from shiftbook.rules import CONTACT_URL_PREFIX, DEFAULT_RULES, EXPORT_PULLED_AT, PLACEHOLDER_IDS, SNAPSHOT_AS_OF, Rules
from shiftbook.schemas import ASSIGNMENTS, BOOK_COLUMNS, PARTICIPANTS, STATUS_COLUMNS
from shiftbook.session import home_dir, join_path, new_run_dir
from shiftbook.sources import loads, sheets, signups, snapshots
from shiftbook.sources import tables as T
from shiftbook.streaming import jobs as streams


def _store(spark, d):
    """Where the home folder keeps what was loaded from ``d``, or None without one."""
    home = home_dir(spark)
    return join_path(home, f"from-{crc32(d.rstrip('/').encode()):08x}") if home and not d.startswith(T.CATALOG) else None


def _p(spark, d):
    """The stored sign-ups if they began with the export that ``d`` holds now, else that export."""
    store = _store(spark, d)
    in_use = store and signups.export_in_use(spark, store)
    if in_use and in_use[1] == signups.delivery_of(spark, T.table_path(d, T.PARTICIPANTS)):
        return signups.stored_signups(spark, store)
    return T.load_participants(spark, d)


def _a(spark, d):
    """The loaded assignments if they are those that ``d`` holds now, else these."""
    store = _store(spark, d)
    loaded = store and snapshots.current_version_path(spark, join_path(store, T.ASSIGNMENTS))
    if loaded and loaded.endswith(signups.delivery_of(spark, T.table_path(d, T.ASSIGNMENTS))):
        return T.read_parquet(spark, loaded, ASSIGNMENTS)
    return T.load_assignments(spark, d)


def _merged(spark, d, root, pulled_at, accepted=None):
    """The sign-ups of ``d`` with its sheet exports, as stored under ``root``.  ``accepted``
    are the rows of these if they were imported before."""
    delivery = "given" if d.startswith(T.CATALOG) else signups.delivery_of(spark, T.table_path(d, T.PARTICIPANTS))
    if accepted is None:
        accepted = sheets.accepted_rows(sheets.parse_sheet_rows(T.load_sheet_rows(spark, d)))
    signups.update_parsed(spark, T.load_participants(spark, d), accepted, root, pulled_at, delivery)
    return signups.stored_signups(spark, root)


def _o(spark, d):
    return T.load_overrides(spark, d)


def _out(spark, out_root, name):
    return out_root or home_dir(spark) or new_run_dir(spark, name)


def _state(spark, state_dir, name):
    home = home_dir(spark)
    return state_dir or (join_path(home, name) if home else new_run_dir(spark, name))


# --- filters -----------------------------------------------------------------

def eligible_shifts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.eligible_shifts(_p(spark, tables_dir), rules)


def completed_shifts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.completed_shifts(_p(spark, tables_dir), rules).select(
        "vanid", "event", "date", "time", "name", "role")


def flaked_shifts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.flaked_shifts(_p(spark, tables_dir), rules).select(
        "vanid", "event", "date", "name", "status", "role")


def live_shifts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.live_shifts(_p(spark, tables_dir), rules).select(
        "vanid", "event", "date", "time", "status", "role")


def recruited_shifts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.recruited_shifts(_p(spark, tables_dir), rules).select(
        "vanid", "date", "time", "role", "recruited_by")


def attended_events(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.attended_events(_p(spark, tables_dir), rules).select("vanid", "event", "date", "time")


def recent_completed_shifts(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                            days: int = 14, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filters.recent_completed_shifts(_p(spark, tables_dir), as_of, days, rules).select(
        "vanid", "event", "date", "status")


def split_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.with_name_parts(_p(spark, tables_dir)).select("vanid", "name", "last_name", "first_name")


# --- per-person features ------------------------------------------------------

def latest_event(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.latest_event(_p(spark, tables_dir), rules)


def latest_recruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.latest_recruiter(_p(spark, tables_dir))


def latest_field_recruiter(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.latest_field_recruiter(_p(spark, tables_dir), rules)


def latest_live_shift(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.latest_live_shift(_p(spark, tables_dir), rules)


def scheduled_flag(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.scheduled_flag(_p(spark, tables_dir), as_of, rules)


def completed_total(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.completed_total(_p(spark, tables_dir), rules)


def flake_total(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.flake_total(_p(spark, tables_dir), rules)


def daily_completions(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.daily_completions(_p(spark, tables_dir), rules)


def rolling_completions(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.rolling_completions(_p(spark, tables_dir), rules)


def recent_completions(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    return features.recent_completions(_p(spark, tables_dir), as_of, rules)


def activity_tier(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    return tier_ops.activity_tier(_p(spark, tables_dir), _a(spark, tables_dir), as_of, rules)


def activity_tier_documented(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    return tier_ops.activity_tier_documented(_p(spark, tables_dir), as_of, rules)


def proper_organizer(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return organizer_ops.proper_organizer(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir), rules)


def tier_history(spark: SparkSession, tables_dir: str, start: date = date(2026, 9, 2),
                 end: date = date(2026, 10, 1), rules: Rules = DEFAULT_RULES) -> DataFrame:
    return tier_ops.tier_history(_p(spark, tables_dir), start, end, rules)


def tier_transitions(spark: SparkSession, tables_dir: str, from_day: date = date(2026, 9, 1),
                     to_day: date = date(2026, 10, 1), rules: Rules = DEFAULT_RULES) -> DataFrame:
    return tier_ops.tier_transitions(spark, _p(spark, tables_dir), from_day, to_day, rules)


# --- the book ------------------------------------------------------------------

def enrich_participants(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    return book.enriched_participants(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir),
                                      as_of, rules)


def engagement_book(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                    base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 22-column engagement book, without writing it."""
    return book.engagement_book(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir),
                                as_of, base_url, rules)


def set_current_status(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                       rules: Rules = DEFAULT_RULES, out_root: str | None = None) -> DataFrame:
    """Writes the 21-column tiered table as a new snapshot (replacing the previous
    one for readers) and returns its person, day, status, organizer and tier."""
    tiered = book.current_status(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir), as_of, rules)
    root = join_path(_out(spark, out_root, "set_current_status"), "current_status")
    snapshots.replace_table(tiered, root)
    return snapshots.read_current(spark, root).select(*STATUS_COLUMNS).select(
        "vanid", "date", "status", "organizer", "curr_status")


def contact_links(spark: SparkSession, tables_dir: str, base_url: str = CONTACT_URL_PREFIX,
                  as_of: datetime = SNAPSHOT_AS_OF, rules: Rules = DEFAULT_RULES,
                  out_root: str | None = None) -> DataFrame:
    """Writes the linked engagement book sorted by shift day and returns each
    signed-up person's token and link."""
    b = engagement_book(spark, tables_dir, as_of, base_url, rules)
    snapshots.replace_table(sorting.sort_by_shift_day(b), join_path(_out(spark, out_root, "contact_links"), "engagement_book"))
    ids = _p(spark, tables_dir).where(F.col("vanid").isNotNull()).select("vanid").distinct()
    return ids.select("vanid", C.contact_token().alias("token"), C.contact_link(base_url).alias("myc_url"))


def daily_engagement_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                             base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES,
                             out_root: str | None = None) -> DataFrame:
    """The daily refresh: build the 22-column book, replace the book table,
    export it as CSV; returns the book as written."""
    root = _out(spark, out_root, "daily_engagement_refresh")
    b = engagement_book(spark, tables_dir, as_of, base_url, rules)
    written = spark.read.parquet(snapshots.replace_table(b, join_path(root, "engagement_book")))
    book.export_book(written, join_path(root, "export"), base_url)
    return written


def export_engagement_table(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                            base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES,
                            out_root: str | None = None) -> DataFrame:
    """Exports the book as a CSV folder ordered by shift day (a new export
    version replaces the previous one for readers); returns the export read back."""
    b = book.engagement_book(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir),
                             as_of, base_url, rules)
    root = join_path(_out(spark, out_root, "export_engagement_table"), "export")
    path = book.export_book(b, root, base_url)
    return book_from_csv(spark, path)


def book_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported book back with its types."""
    types = {"vanid": "bigint", "date": "date", "signup_date": "date", "today14": "date", "today30": "date",
             "cnt_comp_tot": "bigint", "cnt_flake": "bigint", "cnt_comp_14": "bigint", "cnt_comp_30": "bigint"}
    return T.read_csv(spark, path, StructType.fromDDL(", ".join(f"{c} {types.get(c, 'string')}" for c in BOOK_COLUMNS)))


def refresh_from_sheets(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2026, 10, 15, 10, 0, 0),
                        base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES,
                        out_root: str | None = None, pulled_at: datetime = EXPORT_PULLED_AT) -> DataFrame:
    """The morning run from raw sheets to report: quarantine unreadable sheet rows,
    upsert the others into the stored sign-ups, build the 22-column book from
    those, replace the book table and export it; returns the book as written."""
    root, sheet_rows = _out(spark, out_root, "refresh_from_sheets"), T.load_sheet_rows(spark, tables_dir)
    imported = spark.read.parquet(loads.import_signup_sheet(spark, sheet_rows, root).table)
    merged = _merged(spark, tables_dir, out_root or _store(spark, tables_dir) or root, pulled_at, imported)
    b = book.engagement_book(merged, _a(spark, tables_dir), _o(spark, tables_dir), as_of, base_url, rules)
    written = spark.read.parquet(snapshots.replace_table(b, join_path(root, "engagement_book")))
    book.export_book(written, join_path(root, "export"), base_url)
    return written


def apply_late_export(spark: SparkSession, late: DataFrame, tables_dir: str, root: str, as_of: datetime, table: str | None = None,
                      base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merges a late sheet export into the sign-ups and the engagement book stored under
    ``root``, building anew only the rows of people in that export, and returns the book's
    changed rows.  ``table`` names a view that then shows the new book.  Assignments and
    overrides come from ``tables_dir``."""
    signups.keep_sheets(late, root)
    signups.merge_sheets(spark, root)
    people = snapshots.read_current(spark, join_path(root, signups.SHEETS)).select("vanid").distinct()
    books = join_path(root, "engagement_book")
    before = snapshots.read_current(spark, books)
    after = refresh.rebuild_people(before, people, signups.stored_signups(spark, root), _a(spark, tables_dir), _o(spark, tables_dir),
                                   as_of, base_url, rules)
    path = snapshots.replace_table(after, books)
    if table:
        T.publish(spark, table, path)
    return refresh.changed_rows(before, spark.read.parquet(path), people, base_url)


def turfed_participants(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return book.turfed_participants(_p(spark, tables_dir), _a(spark, tables_dir), as_of)


# --- report ---------------------------------------------------------------------

def volunteer_roster(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                     base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.volunteer_roster(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir),
                                    as_of, base_url, rules)


def filter_roster(spark: SparkSession, tables_dir: str, tiers: list[str] | None = None,
                  scheduled: str | None = "False", organizer: str | None = None,
                  as_of: datetime = SNAPSHOT_AS_OF, base_url: str = CONTACT_URL_PREFIX,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roster narrowed by tiers (default all), scheduled state (default not
    scheduled) and organizer (default any)."""
    return reports.filter_roster(volunteer_roster(spark, tables_dir, as_of, base_url, rules),
                                 tiers, scheduled, organizer, rules)


def call_list(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
              base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.call_list(volunteer_roster(spark, tables_dir, as_of, base_url, rules), rules)


def household_roster(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF, base_url: str = CONTACT_URL_PREFIX,
                     placeholders: tuple[int, ...] = PLACEHOLDER_IDS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The roster with people who share phone numbers on one line, so each household is called once."""
    return clusters.household_roster(_p(spark, tables_dir), volunteer_roster(spark, tables_dir, as_of, base_url, rules), placeholders, rules)


def organizer_call_progress(spark: SparkSession, tables_dir: str, first: date = date(2026, 8, 19), last: date = date(2026, 9, 17),
                            follow_days: int = 14, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per organizer and day: people on the call list, and how many took a shift soon after."""
    return call_progress.organizer_call_progress(_p(spark, tables_dir), _a(spark, tables_dir), _o(spark, tables_dir), first, last,
                                                 follow_days, rules)


def roster_history(spark: SparkSession, tables_dir: str, first: date = SNAPSHOT_AS_OF.date(), hour: int = 10, out_root: str | None = None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What the roster said each morning, as periods; adds the mornings since the last run.

    Mornings are ``first`` and all later days with a sheet export.  A morning's roster knows
    the sheets exported up to ``hour``."""
    root = join_path(out_root or _store(spark, tables_dir) or new_run_dir(spark, "roster_history"), "roster_history")
    p, raw = T.load_participants(spark, tables_dir), T.load_sheet_rows(spark, tables_dir)
    last = rosters.last_morning(spark, root)
    exported = raw.select(F.to_date("exported_at").alias("day")).where(F.col("day") > F.lit(last or first)).distinct().collect()
    mornings = sorted({r.day for r in exported} | (set() if last else {first}))  # one for each calendar day
    if mornings:
        clocks = [datetime(m.year, m.month, m.day, hour) for m in mornings]
        found = join_path(new_run_dir(spark, "roster_history"), "mornings")
        (rosters.morning_rosters(p, raw, _a(spark, tables_dir), _o(spark, tables_dir), clocks, rules)
         .write.partitionBy("morning").parquet(found))
        for morning in mornings:
            rosters.add_morning(spark.read.schema(rosters.ROSTERS).parquet(found).where(F.col("morning") == F.lit(morning)), root, morning)
    return rosters.read_history(spark, root)


def shift_suggestions(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF, days: int = 14, suggestions: int = 3,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Coming shifts to offer each volunteer on the call list, the likeliest to be accepted first."""
    listed = call_list(spark, tables_dir, as_of, rules=rules).select("vanid").distinct()
    return offers.shift_suggestions(_p(spark, tables_dir), listed, as_of, days, suggestions, rules)


def expected_turnout(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF, days: int = 14,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Volunteers expected to show up at each event of the coming days."""
    return turnout.expected_turnout(_p(spark, tables_dir), as_of, days, rules)


def tier_counts(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.tier_counts(spark, activity_tier(spark, tables_dir, as_of, rules), rules)


def organizer_tier_counts(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.organizer_tier_counts(volunteer_roster(spark, tables_dir, as_of, rules=rules), rules)


def organizer_scheduled_counts(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.organizer_scheduled_counts(volunteer_roster(spark, tables_dir, as_of, rules=rules))


def organizer_leaderboard(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.organizer_leaderboard(volunteer_roster(spark, tables_dir, as_of, rules=rules), rules)


def region_tier_counts(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.region_tier_counts(_p(spark, tables_dir), _a(spark, tables_dir), as_of, rules)


def daily_status_changes(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                         previous: datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People whose tier or scheduled flag changed since the previous day's run."""
    previous = previous or (as_of - timedelta(days=1))
    return reports.daily_status_changes(_p(spark, tables_dir), _a(spark, tables_dir), as_of, previous, rules)


def recruiter_retention(spark: SparkSession, tables_dir: str, min_completions: int = 2,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per recruiter: people credited and how many completed at least two shifts."""
    return reports.recruiter_retention(_p(spark, tables_dir), min_completions, rules)


def organizer_workload(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF, days: int = 7,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per organizer: volunteers, first calls to make and upcoming confirmations."""
    return reports.organizer_workload(_p(spark, tables_dir), volunteer_roster(spark, tables_dir, as_of, rules=rules),
                                      as_of, days, rules)


def active_volunteers_daily(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    return activity.active_volunteers_daily(spark, _p(spark, tables_dir), as_of, rules)


def flake_rate(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.flake_rate(_p(spark, tables_dir), rules)


def person_engagement_profile(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                              base_url: str = CONTACT_URL_PREFIX, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.person_engagement_profile(_p(spark, tables_dir), _a(spark, tables_dir),
                                             _o(spark, tables_dir), as_of, base_url, rules)


# --- data quality ----------------------------------------------------------------

def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [T.PARTICIPANTS, T.ASSIGNMENTS, T.OVERRIDES, T.SHEET_ROWS]
    return quality.column_null_profile(spark, {n: T.load_table(spark, tables_dir, n) for n in names})


def duplicate_signup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_signup_rows(_p(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_variants(_p(spark, tables_dir))


def same_slot_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.same_slot_double_bookings(_p(spark, tables_dir))


def organizer_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.organizer_spelling_variants(_p(spark, tables_dir), _a(spark, tables_dir))


def late_entered_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_entered_signups(_p(spark, tables_dir))


def heaviest_person_ids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return quality.heaviest_person_ids(_p(spark, tables_dir), k)


def orphan_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_assignments(_p(spark, tables_dir), _a(spark, tables_dir))


def unassigned_volunteers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unassigned_volunteers(_p(spark, tables_dir), _a(spark, tables_dir))


def multi_assigned_volunteers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_assigned_volunteers(_a(spark, tables_dir))


def duplicate_person_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.duplicate_person_clusters(_p(spark, tables_dir))


# --- activity analyses --------------------------------------------------------------

def first_time_volunteers(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return activity.first_time_volunteers(_p(spark, tables_dir), as_of)


def no_show_streaks(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return activity.no_show_streaks(_p(spark, tables_dir), as_of)


def reactivated_volunteers(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return activity.reactivated_volunteers(_p(spark, tables_dir), as_of)


def monthly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_retention_cohorts(_p(spark, tables_dir))


def volunteer_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.volunteer_streaks(_p(spark, tables_dir))


def weekly_completions_by_organizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_completions_by_organizer(_p(spark, tables_dir), _a(spark, tables_dir))


def upcoming_daily_commitments(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                               days: int = 14) -> DataFrame:
    return activity.upcoming_daily_commitments(spark, _p(spark, tables_dir), as_of, days)


def upcoming_shift_list(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                        days: int = 7) -> DataFrame:
    return activity.upcoming_shift_list(_p(spark, tables_dir), _a(spark, tables_dir), as_of, days)


def event_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.event_turnout(_p(spark, tables_dir))


def recruiter_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.recruiter_yield(_p(spark, tables_dir))


def signup_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.signup_lead_time(_p(spark, tables_dir))


def time_to_first_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.time_to_first_completion(_p(spark, tables_dir))


def top_event_titles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return activity.top_event_titles(_p(spark, tables_dir), k)


def approx_weekly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_weekly_reach(_p(spark, tables_dir))


def approx_shift_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_shift_quantiles(_p(spark, tables_dir))


def active_volunteers_any_period(spark: SparkSession, tables_dir: str, periods: list[tuple[date, date]] | None = None,
                                 out_root: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate distinct volunteers of each period (default: all runs of whole months
    from November 2025 to September 2026), from a sketch stored for each shift day."""
    root = join_path(out_root or _store(spark, tables_dir) or new_run_dir(spark, "active_volunteers_any_period"), "daily_volunteers")
    reach.store_days(spark, reach.day_sketches(_p(spark, tables_dir), rules), root)
    return reach.active_in_periods(spark, root, reach.months(date(2025, 11, 1), date(2026, 9, 30)) if periods is None else periods)


def flake_risk_model(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return models.flake_risk_model(_p(spark, tables_dir), as_of)


def return_likelihood_model(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return models.return_likelihood_model(_p(spark, tables_dir), as_of)


# --- changes between exports -----------------------------------------------------------

def assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which organizer was responsible for whom and when, from the kept weekly exports."""
    return history.assignment_history(T.load_table(spark, tables_dir, T.ASSIGNMENT_EXPORTS))


def organizer_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose organizers changed from one weekly export to the next."""
    return history.organizer_reassignments(T.load_table(spark, tables_dir, T.ASSIGNMENT_EXPORTS))


def signup_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sign-ups and moved statuses of each morning's sheet export."""
    return history.signup_change_log(T.load_participants(spark, tables_dir), T.load_sheet_rows(spark, tables_dir))


def confirmation_outcomes(spark: SparkSession, tables_dir: str, taken_at: datetime = datetime(2026, 10, 1, 6, 30)) -> DataFrame:
    """How shifts turned out, by the status they had before the day."""
    return history.confirmation_outcomes(T.load_participants(spark, tables_dir), T.load_sheet_rows(spark, tables_dir), taken_at)


def handover_outcomes(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF, days: int = 28,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether volunteers stay active after a handover to another organizer."""
    return history.handover_outcomes(_p(spark, tables_dir), T.load_table(spark, tables_dir, T.ASSIGNMENT_EXPORTS), as_of, days, rules)


def restore_scrubbed_ids(spark: SparkSession, tables_dir: str, placeholders: tuple[int, ...] = PLACEHOLDER_IDS) -> DataFrame:
    """Sign-ups whose id was scrubbed or lost, given back to the person they belong to."""
    return clusters.restore_scrubbed_ids(_p(spark, tables_dir), placeholders)


# --- loads and sheet import -----------------------------------------------------------

def import_signup_sheet(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the typed sheet rows and the quarantine; returns the typed rows."""
    result = loads.import_signup_sheet(spark, T.load_sheet_rows(spark, tables_dir),
                                       _out(spark, out_root, "import_signup_sheet"))
    return spark.read.parquet(result.table)


def sheet_row_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the typed sheet rows and the quarantine; returns the quarantine."""
    result = loads.import_signup_sheet(spark, T.load_sheet_rows(spark, tables_dir),
                                       _out(spark, out_root, "sheet_row_quarantine"))
    return spark.read.parquet(result.quarantine)


def load_region_assignment(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the new assignment snapshot (NULL ids quarantined) and returns it."""
    delivery = "given" if tables_dir.startswith(T.CATALOG) else signups.delivery_of(spark, T.table_path(tables_dir, T.ASSIGNMENTS))
    root = out_root or _store(spark, tables_dir) or new_run_dir(spark, "load_region_assignment")
    result = loads.load_region_assignment(spark, T.load_assignments(spark, tables_dir), root, delivery)
    return spark.read.schema(ASSIGNMENTS).parquet(result.table)


def merge_sheet_exports(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                        pulled_at: datetime = EXPORT_PULLED_AT) -> DataFrame:
    """Upserts the sheet exports into the stored sign-ups and returns them.

    A full export that was delivered since is taken in first; ``pulled_at`` says when it
    was pulled, and sheets pulled before count as known to it."""
    root = out_root or _store(spark, tables_dir) or new_run_dir(spark, "merge_sheet_exports")
    return _merged(spark, tables_dir, root, pulled_at)


def load_signup_csv(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Loads a full sign-up export in CSV, replaces the stored table and returns it.  An
    export with a missing or renamed column, or an unreadable day, changes nothing."""
    stored = snapshots.replace_table(T.read_csv(spark, path, PARTICIPANTS), join_path(out_root, T.PARTICIPANTS))
    return T.read_parquet(spark, stored, PARTICIPANTS)


def scrubbed_signups(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Sign-ups to share outside the campaign: keys in place of people, no names or phones."""
    return scrubbing.scrubbed_signups(_p(spark, tables_dir), secret)


# --- streaming ------------------------------------------------------------------------

def stream_sheet_exports(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         pulled_at: datetime = EXPORT_PULLED_AT) -> DataFrame:
    """Upserts sheet exports as they land into the stored sign-ups that all jobs read."""
    state = _state(spark, state_dir, "stream_sheet_exports")
    store = state if state_dir else _store(spark, tables_dir) or state
    signups.take_in_export(spark, T.load_participants(spark, tables_dir), store, pulled_at,
                           signups.delivery_of(spark, T.table_path(tables_dir, T.PARTICIPANTS)))
    return streams.stream_sheet_exports(spark, T.table_path(tables_dir, T.SHEET_ROWS), state, store)


def streaming_person_counters(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_person_counters(spark, T.table_path(tables_dir, T.PARTICIPANTS), _state(spark, state_dir, "streaming_person_counters"))


def streaming_daily_active(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_daily_active(spark, T.table_path(tables_dir, T.PARTICIPANTS), _state(spark, state_dir, "streaming_daily_active"))


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
