"""Spark session defaults and the shared work folder.

Jobs that write tables (snapshots, quarantines, streaming state) put them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage so a lost executor's work can be recomputed or re-read; a
machine-local folder is only acceptable on a single-machine ``local[...]`` master.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shiftbook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume.

    ``master`` is left to ``spark-submit`` when None.  On a cluster size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB;
    AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


#: Bytes of a Parquet table that one task reads at most.  Sign-ups take some 20 times that in memory.
SCAN_BYTES = 8 << 20
#: Bytes of a Parquet table for which a shuffle gets one more partition; small ones are put together again.
SHUFFLE_BYTES = 4 << 20
#: Bytes of a shuffle up to which small partitions are put together for one task.  In memory they take some 7 times that.
TASK_BYTES = 8 << 20
_SCAN, _SHUFFLE = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def size_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Let a table of ``table_bytes`` be worked on by more tasks instead of larger ones.

    Repetitive columns make sign-ups many times smaller on disk than in memory, so tasks
    sized by the usual limits would sort or group gigabytes.  Settings of the session that
    make smaller tasks already are kept."""
    for key, most in ((_SCAN, SCAN_BYTES), (_TASK, TASK_BYTES)):
        number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()).groups()
        if int(number) << 10 * " kmgtp".index(unit or " ") > most:
            spark.conf.set(key, str(most))
    partitions = table_bytes // SHUFFLE_BYTES
    if partitions > shuffle_parts(spark):
        spark.conf.set(_SHUFFLE, str(partitions))


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many parts a shuffle deals its rows before small ones are put together."""
    return int(spark.conf.get(_SHUFFLE, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder configured by the cluster wins.  Only when none is configured and
    the master is ``local[...]`` (tests, a laptop) is a fresh local folder made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftbook-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root for tables the jobs write: ``<checkpoint dir>/shiftbook``."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/shiftbook"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def home_dir(spark: SparkSession) -> str | None:
    """The folder, on shared storage, where tables and streams have their fixed places."""
    return spark.conf.get("spark.shiftbook.home", None)


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "home_dir", "ensure_checkpoint_dir", "work_root", "new_run_dir",
           "join_path", "is_local_path", "local_path", "shuffle_parts", "size_tasks"]
