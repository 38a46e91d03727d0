"""Streaming jobs: running person counters, daily active volunteers and the
upsert of the morning sheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from shiftbook.functions import columns as C
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.schemas import PARTICIPANTS, SHEET_ROWS
from shiftbook.session import join_path
from shiftbook.sources import sheets, signups
from shiftbook.streaming.common import BATCH, COMPACT_EVERY, compact_log, latest_from_log, read_stream, run_update_stream, start_stateful

COUNTERS_SCHEMA = StructType([
    StructField("vanid", LongType()), StructField("signups", LongType()),
    StructField("completed", LongType()), StructField("flakes", LongType()),
    StructField("last_date", DateType()), StructField(BATCH, IntegerType()),
])

DAILY_SCHEMA = StructType([
    StructField("day", DateType()), StructField("vanid", LongType()),
    StructField("completions", LongType()), StructField(BATCH, IntegerType()),
])


def person_counters(signups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running sign-up, completion and flake counts and latest shift day per person."""
    return (signups.where(F.col("vanid").isNotNull()).groupBy("vanid").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(C.truthy(F.col("status") == rules.completed_status)).alias("completed"),
        F.count_if(C.truthy(F.col("status").isin(rules.no_show_status, rules.declined_status))).alias("flakes"),
        F.max("date").alias("last_date")))


def stream_person_counters(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str | None = None,
                           rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process the sign-up files that have landed, keep the counters, return them."""
    stream = read_stream(spark, source_dir, PARTICIPANTS, file_glob, max_files_per_trigger)
    run_update_stream(person_counters(stream, rules), state_dir).awaitTermination()
    compact_log(spark, state_dir, COUNTERS_SCHEMA, ["vanid"], compact_every)
    return latest_from_log(spark, state_dir, COUNTERS_SCHEMA, ["vanid"])


def daily_completers(signups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible completions per shift day and person (event time, no watermark:
    a late row, however late, updates its day)."""
    return (signups.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & C.completed(rules))
            .groupBy(F.col("date").alias("day"), "vanid").agg(F.count(F.lit(1)).alias("completions")))


def stream_daily_active(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str | None = None,
                        rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Distinct volunteers and completions per shift day over the landed sign-ups."""
    stream = read_stream(spark, source_dir, PARTICIPANTS, file_glob, max_files_per_trigger)
    run_update_stream(daily_completers(stream, rules), state_dir).awaitTermination()
    compact_log(spark, state_dir, DAILY_SCHEMA, ["day", "vanid"], compact_every)
    per_person = latest_from_log(spark, state_dir, DAILY_SCHEMA, ["day", "vanid"])
    return per_person.groupBy("day").agg(F.count(F.lit(1)).alias("volunteers"),
                                         F.sum("completions").alias("completions"))


def stream_sheet_exports(spark: SparkSession, source_dir: str, state_dir: str, store: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the landed sheet exports into the sign-ups stored under ``store`` and return them.

    Each micro-batch rewrites only the shift days it changes.  The stored sheets decide
    which row of a shift is the latest, so the stream needs no state of its own and a
    batch that runs again after a restart changes nothing.  Rejected rows go to a quarantine
    written by an exactly-once file sink."""
    raw = read_stream(spark, source_dir, SHEET_ROWS, file_glob, max_files_per_trigger)
    rejected = sheets.quarantined_rows(sheets.parse_sheet_rows_stream(raw)).dropDuplicates(["sheet_row"])
    quarantine = start_stateful(spark, rejected.writeStream.format("parquet")
                                .option("checkpointLocation", join_path(state_dir, "quarantine_checkpoint"))
                                .option("path", join_path(state_dir, "quarantine")).trigger(availableNow=True))

    def merge(batch: DataFrame, batch_id: int) -> None:
        signups.keep_sheets(batch, store)
        signups.merge_sheets(batch.sparkSession, store)

    (raw.writeStream.foreachBatch(merge).option("checkpointLocation", join_path(state_dir, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    quarantine.awaitTermination()
    return signups.stored_signups(spark, store)
