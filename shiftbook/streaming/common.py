"""Building blocks shared by the streaming jobs.

Sources are folders of Parquet files that grow as exports land (a file glob
can narrow the folder to one table).  Stateful aggregations run in update mode
and hand each micro-batch's changed keys to ``foreachBatch``, which appends
them to an update log under ``<state_dir>/updates/batch_id=<n>/attempt=<id>``.
A replayed batch after a restart writes a new attempt with the same content;
readers take, per key, the row of the highest batch, so replays change
nothing.  Progress and aggregation state live in ``<state_dir>/checkpoint``.

So that readers do not rescan every batch ever written, ``compact_log``
periodically writes the current value per key as a new version of
``<state_dir>/compacted`` tagged with the last batch it covers; readers then
read that version plus only the later batch folders (partition pruning on
``batch_id``).  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shiftbook.session import join_path
from shiftbook.sources import snapshots
from shiftbook.sources.tables import checked

BATCH = "batch_id"
_STATE = "spark.sql.streaming.stateStore"
#: Aggregation state on the executors' disks, of which each batch saves only the changes.
STATE_SETTINGS = {f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                  f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true"}


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``source_dir``.  A missing, renamed or
    retyped column in a file that has landed is an error before the stream starts."""
    reader = spark.readStream.schema(schema)
    fs, source = snapshots.hadoop_fs(spark, source_dir)
    if fs.exists(source) and not fs.getFileStatus(source).isDirectory():
        source_dir, file_glob = source_dir.rsplit("/", 1)
    landed = spark.read.option("mergeSchema", True).option("pathGlobFilter", file_glob or "*").parquet(source_dir)
    unknown = set(landed.columns) - set(schema.names)
    if unknown:
        raise ValueError(f"unexpected columns in {source_dir}: {', '.join(sorted(unknown))}")
    checked(landed, schema, source_dir)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def update_log_writer(log_dir: str):
    """``foreachBatch`` function appending a batch's changed rows to the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = join_path(log_dir, f"{BATCH}={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(path)
    return write


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with its state in RocksDB, since state that grows with the number of
    keys would not fit in memory.  A stream begun with another store goes on with that one."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return writer.start()  # the stream keeps a copy of the settings
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_update_stream(aggregated: DataFrame, state_dir: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the update-mode query writing to the update log; with
    ``available_now`` it processes what has landed and stops."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", join_path(state_dir, "checkpoint"))
              .foreachBatch(update_log_writer(join_path(state_dir, "updates"))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_stateful(aggregated.sparkSession, writer)


COMPACT_EVERY = 50


def _log_batches(spark: SparkSession, state_dir: str) -> list[int]:
    fs, root = snapshots.hadoop_fs(spark, join_path(state_dir, "updates"))
    if not fs.exists(root):
        return []
    prefix = f"{BATCH}="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def _compacted(spark: SparkSession, state_dir: str) -> tuple[str | None, int]:
    """Newest compacted version and the last batch it covers (-1 if none)."""
    path = snapshots.current_version_path(spark, join_path(state_dir, "compacted"))
    if path is None:
        return None, -1
    return path, int(path.rsplit("-upto", 1)[1])


def _latest_rows(spark: SparkSession, state_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key the newest row, ``batch_id`` kept."""
    base_path, upto = _compacted(spark, state_dir)
    log = (spark.read.schema(StructType(list(schema.fields))).option("basePath", join_path(state_dir, "updates"))
           .parquet(join_path(state_dir, "updates"))
           .where(F.col(BATCH) > upto).drop("attempt"))
    if base_path is not None:
        log = spark.read.schema(StructType(list(schema.fields))).parquet(base_path).unionByName(log)
    newest = F.row_number().over(Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(BATCH).desc()))
    return log.withColumn("_r", newest).where(F.col("_r") == 1).drop("_r")


def compact_log(spark: SparkSession, state_dir: str, schema: StructType, keys: list[str],
                every: int = COMPACT_EVERY) -> str | None:
    """Write a new compacted version when ``every`` or more batches arrived
    since the last one; returns its folder, or None when not yet due."""
    batches = _log_batches(spark, state_dir)
    _, upto = _compacted(spark, state_dir)
    newer = [b for b in batches if b > upto]
    if len(newer) < every:
        return None
    return snapshots.replace_table(_latest_rows(spark, state_dir, schema, keys), join_path(state_dir, "compacted"),
                                   tag=f"upto{max(newer)}")


def latest_from_log(spark: SparkSession, state_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current value per key: the row of the highest batch in the update log."""
    return _latest_rows(spark, state_dir, schema, keys).drop(BATCH)
