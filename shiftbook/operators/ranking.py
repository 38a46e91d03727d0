"""Numbering and ranking rows.

``top_k`` uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition.  ``numbered``
numbers rows within groups.  ``competition_rank`` ranks a whole frame by first
collapsing it to its distinct sort values, so only those are ordered in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import ensure_checkpoint_dir, shuffle_parts


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, partition_by: list[str], order: list[Column], col: str,
             partitions: int | None = None) -> DataFrame:
    """Row numbers 1, 2, 3 ... without gaps within each group, ``order`` being a
    total order within the group.

    A group may be far larger than one task can sort, so no window is taken over
    a whole group.  Rows are range-partitioned on (group, order), which splits a
    large group over many partitions, and sorted within each partition; a row's
    position inside its partition comes from ``monotonically_increasing_id``.
    The placed rows are checkpointed, so every later read sees the same
    placement.  The offset of each (group, partition) is the number of the
    group's rows in lower partitions, computed from a table of one count per
    (group, partition), and added to the position."""
    if partitions is None:
        partitions = shuffle_parts(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in partition_by] + list(order)
    # Range bounds come from sampling, so the placement is materialized once:
    # the counts and the rows below then read the very same partitions.
    placed = (df.repartitionByRange(partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    pieces = placed.groupBy(*partition_by, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    spec = Window.partitionBy(*partition_by) if partition_by else Window
    # ``pieces`` has at most one row per (group, partition): a bounded table.
    before = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*[F.col(c).alias(f"_g_{c}") for c in partition_by],
                            F.col("_pid").alias("_g_pid"), "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = None
    for c in partition_by + ["_pid"]:
        part = F.col(c).eqNullSafe(F.col(f"_g_{c.lstrip('_')}" if c == "_pid" else f"_g_{c}"))
        cond = part if cond is None else cond & part
    joined = placed.join(offsets, cond, "inner")
    number = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, number.alias(col))


def competition_rank(df: DataFrame, by: list[str], col: str, descending: bool = True,
                     tie_break: list[str] | None = None) -> DataFrame:
    """Rank by the non-NULL columns ``by``: one plus the number of rows ahead,
    so ties share a rank and the next rank skips.

    Rows are numbered in (``by``, ``tie_break``) order with ``numbered`` (no
    single task sorts the frame); a tie's rank is its smallest number, found by
    a map-side combined ``min`` per distinct ``by`` value."""
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in by]
    order += [F.col(c).asc_nulls_last() for c in (tie_break or [c for c in df.columns if c not in by])]
    with_number = numbered(df, [], order, "_num")
    ranks = with_number.groupBy(*by).agg(F.min("_num").cast("int").alias(col))
    return with_number.join(ranks, by, "inner").drop("_num")
