"""What the volunteer roster said each morning, kept as periods.

Each morning is one new folder: the periods that ended that morning, and all that are
open after it.  The history is the ended periods of all folders with the open ones of the
newest.  Earlier folders are never written again, so a later correction of the sign-ups
changes no period that had ended, and a morning is there whole or not at all.

The rosters of several mornings come from one pass over the sign-ups: each row is
known on an unbroken run of mornings, until a sheet export replaces it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.features import sched_flag
from shiftbook.operators.organizer import resolve_proper_organizer
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.schemas import PARTICIPANT_COLUMNS
from shiftbook.session import join_path
from shiftbook.sources import sheets, snapshots

_LINE = ["vanid", "proper_organizer"]
ROSTERS = "vanid long, proper_organizer string, curr_status string, sched_bool string, morning date"
_PERIODS = "vanid long, proper_organizer string, valid_from date, valid_to date, curr_status string, sched_bool string"


def _known_signups(p: DataFrame, raw: DataFrame, mornings: list[datetime]) -> DataFrame:
    """Every version of the sign-ups with the first and last of the ``mornings`` that knew
    it, as positions ``since`` and ``until``."""
    clocks = F.array(*[C.as_timestamp(m) for m in mornings])
    since = F.size(F.filter(clocks, lambda clock: clock < F.col("exported_at")))
    known = raw.where(F.col("exported_at") <= C.as_timestamp(mornings[-1]))
    found = sheets.accepted_rows(sheets.parse_sheet_rows(known)).withColumn("since", since)
    key = F.struct(*sheets.SHIFT_KEY)
    newest = (found.groupBy(key.alias("_key"), "since")
              .agg(F.max(F.struct("exported_at", "sheet_row", *PARTICIPANT_COLUMNS)).alias("_row")))
    # At most one row for each shift and morning.
    replaced = F.lead("since", 1, len(mornings)).over(Window.partitionBy("_key").orderBy("since"))
    from_sheets = newest.select(*[F.col("_row")[c].alias(c) for c in PARTICIPANT_COLUMNS], "since", (replaced - 1).alias("until"))
    first = newest.groupBy("_key").agg(F.min("since").alias("_first"))
    others, listed = sheets.split_by_shifts(p, found)
    given = (skew_safe_join(listed.withColumn("_key", key), first, ["_key"])
             .select(*PARTICIPANT_COLUMNS, F.lit(0).alias("since"), (F.coalesce("_first", F.lit(len(mornings))) - 1).alias("until"))
             .unionByName(others.withColumns({"since": F.lit(0), "until": F.lit(len(mornings) - 1)})))
    return given.where("until >= 0").unionByName(from_sheets)


def morning_rosters(p: DataFrame, raw: DataFrame, a: DataFrame, overrides: DataFrame, mornings: list[datetime],
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(morning, vanid, proper_organizer, curr_status, sched_bool): the volunteer roster of
    each of the ``mornings`` (ascending), with the sheet rows exported by then merged in."""
    comp, live = C.truthy(C.completed(rules)), C.truthy(C.live(rules))
    oldest = F.date_sub(C.today(mornings[0]), rules.long_window_days - 1)
    # Days matter only for completions that lie in a window; all other rows of a person fall together.
    facts = (_known_signups(p, raw, mornings).where("vanid is not null")
             .groupBy("vanid", "since", "until", F.when(comp & (F.col("date") >= oldest), F.col("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(C.truthy(C.eligible(rules))).alias("eligible"), F.count_if(live).alias("live"),
                  F.count_if(live & F.col("date").isNull()).alias("undated"), F.max(F.when(live, F.col("date"))).alias("last_shift"),
                  F.max(F.when(C.truthy(C.recruited(rules)), C.latest_key(F.col("recruited_by")))).alias("recruit")))
    clock = F.element_at(F.array(*[C.as_timestamp(m) for m in mornings]), F.col("at") + 1)

    def done(days: int) -> Column:
        return F.sum(F.when(C.trailing_window(F.col("day"), F.to_date("clock"), days), F.col("rows")).otherwise(0))

    people = (facts.withColumn("at", F.explode(F.sequence("since", "until"))).withColumn("clock", clock).groupBy("vanid", "clock")
              .agg(F.sum("eligible").alias("eligible"), F.sum("live").alias("live"), F.sum("undated").alias("undated"),
                   F.max("last_shift").alias("last_shift"), F.max("recruit")["v"].alias("last_recruit"),
                   done(rules.short_window_days).alias("c14"), done(rules.long_window_days).alias("c30")).where("eligible > 0"))
    a = a.where("vanid is not null")
    times = F.lit(1) if rules.is_documented else F.coalesce("k", F.lit(1))
    scheduled = sched_flag(F.when(F.col("undated") == 0, F.col("last_shift")), F.col("clock"))
    lines = (people.join(a.groupBy("vanid").agg(F.count(F.lit(1)).alias("k")), "vanid", "left")
             .join(a.select("vanid", "organizer").distinct(), "vanid", "left"))
    return (resolve_proper_organizer(lines, overrides, rules)
            .select(F.to_date("clock").alias("morning"), *_LINE, C.tier(F.col("c14") * times, F.col("c30") * times, rules).alias("curr_status"),
                    F.when(F.col("live") > 0, scheduled).alias("sched_bool")).distinct())


def last_morning(spark: SparkSession, root: str) -> date | None:
    names = snapshots.list_versions(spark, root)
    return date.fromisoformat(names[-1][-10:]) if names else None


def _periods(spark: SparkSession, root: str, names: list[str], ended: bool) -> DataFrame:
    if not names:
        return spark.createDataFrame([], _PERIODS)
    found = (spark.read.schema(f"{_PERIODS}, v string, ended boolean").option("basePath", root)
             .parquet(*[join_path(root, name) for name in names]))
    return found.where(F.col("ended") == ended).drop("v", "ended")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each roster line and unbroken run of mornings on which its tier and
    scheduled flag stayed the same.  ``valid_to`` is the first morning after the run,
    NULL while it lasts."""
    names = snapshots.list_versions(spark, root)
    return _periods(spark, root, names, True).unionByName(_periods(spark, root, names[-1:], False))


def roster_on(history: DataFrame, morning: date) -> DataFrame:
    """The roster lines as they were on a morning."""
    valid = (F.col("valid_from") <= F.lit(morning)) & F.coalesce(F.col("valid_to") > F.lit(morning), F.lit(True))
    return history.where(valid).drop("valid_from", "valid_to")


def add_morning(roster: DataFrame, root: str, morning: date) -> bool:
    """Add the roster of a morning to the history.  A morning that is not later than the
    last one changes nothing; returns whether it was added."""
    spark = roster.sparkSession
    last = last_morning(spark, root)
    if last and morning <= last:
        return False
    said = F.struct("valid_from", "curr_status", "sched_bool")
    both = (_periods(spark, root, snapshots.list_versions(spark, root)[-1:], False).select(*_LINE, said.alias("before"), F.lit(None).alias("now"))
            .unionByName(roster.withColumn("valid_from", F.lit(morning)).select(*_LINE, F.lit(None).alias("before"), said.alias("now"))))
    before, now = F.col("before"), F.col("now")
    same = (before.isNotNull() & now.isNotNull() & before["curr_status"].eqNullSafe(now["curr_status"])
            & before["sched_bool"].eqNullSafe(now["sched_bool"]))

    def period(said: Column, end: date | None) -> Column:
        return F.struct(said["valid_from"].alias("valid_from"), F.lit(end).cast("date").alias("valid_to"),
                        said["curr_status"].alias("curr_status"), said["sched_bool"].alias("sched_bool"))

    periods = F.array_compact(F.array(F.when(same, period(before, None)), F.when(before.isNotNull() & ~same, period(before, morning)),
                                      F.when(now.isNotNull() & ~same, period(now, None))))
    (both.groupBy(*_LINE).agg(F.max("before").alias("before"), F.max("now").alias("now"))
     .select(*_LINE, F.explode(periods).alias("period")).select(*_LINE, "period.*").withColumn("ended", F.col("valid_to").isNotNull())
     .write.mode("errorifexists").partitionBy("ended").parquet(join_path(root, snapshots.new_version(morning.isoformat()))))
    return True
