"""The prefix trie of conversations: which of them begin with the same turns.

Conversations are sorted by their turns, so that those with a common beginning are
neighbours.  Each two neighbours are an edge whose depth is the number of turns they
share.  A union-find over the edges, deepest first, builds the trie from its leaves:
components that meet at a depth become the children of one branching node there, and
the turns between two branchings are nodes with a single child.

The sorted conversations are cut into ranges, and each range builds its own forest.  Only the
nodes on the way to a range's first and last conversation can go on in a
neighbouring range.  They are left as partial sums and added up afterwards; a node, or
a child, that several ranges have counts in the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import new_run_dir

RANGE_BYTES = 8 << 20
_TURN = 8  # bytes of a turn's hash in a path
_NODE = ("conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved long, ends string, "
         "key binary, parent_key binary, parent_id long")


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    n = min(len(a), len(b)) // _TURN
    differ = np.flatnonzero(np.frombuffer(a, np.uint64, n) != np.frombuffer(b, np.uint64, n))
    return int(differ[0]) if len(differ) else n


class _Forest:
    """The nodes of one range of sorted distinct paths.

    ``before`` and ``after`` are the turns that the first path shares with the range
    before and the last one with the range after; -1 without such a range."""

    def __init__(self, paths: list[bytes], sizes: list[list[int]], ids: list[int], members: list[int], ends: list[str], before: int, after: int):
        self.paths, self.sizes, self.before, self.after = paths, sizes, before, after
        self.edges = [_shared(a, b) for a, b in zip(paths, paths[1:])]
        self.leader = list(range(len(paths)))
        self.last = list(range(len(paths)))
        self.depth = [len(p) // _TURN for p in paths]
        self.ids, self.members = list(ids), list(members)
        self.children = [0] * len(paths)
        self.leaves = [int(onward < depth) for onward, depth in zip(self.edges + [after], self.depth)]
        self.saved = [0] * len(paths)
        self.ending = list(ends)  # digest of what ends at the component's present depth
        self.waiting = [[] for _ in paths]  # finished nodes that still lack their parent's id
        self.rows = []

    def find(self, i: int) -> int:
        while self.leader[i] != i:
            self.leader[i] = self.leader[self.leader[i]]
            i = self.leader[i]
        return i

    def climb(self, c: int, to: int) -> None:
        """Finish the nodes of a component that lie deeper than ``to``."""
        while self.depth[c] > to:
            d, first = self.depth[c], c == 0  # a component is led by its first path
            begun_before = first and d <= self.before
            shared = begun_before or self.last[c] == len(self.paths) - 1 and d <= self.after
            if d:
                size = self.sizes[c][d - 1]
                self.saved[c] += self.members[c] * size - (0 if begun_before else size)
            path = self.paths[c]
            key = hashlib.md5(path[:d * _TURN]).digest() if shared else None
            row = [self.ids[c], d, self.members[c], self.children[c], self.leaves[c], self.saved[c], self.ending[c], key, None, None]
            for child in self.waiting[c]:
                child[8:] = [key, None if shared else self.ids[c]]
            self.rows.append(row)
            self.waiting[c] = [row]
            self.children[c], self.ending[c], self.depth[c] = int(not begun_before), None, d - 1

    def grow(self) -> list[list]:
        """Join neighbours from the deepest edge on; returns the finished nodes."""
        for i in sorted(range(len(self.edges)), key=self.edges.__getitem__, reverse=True):
            a, b = self.find(i), self.find(i + 1)
            self.climb(a, self.edges[i])
            self.climb(b, self.edges[i])
            # The right one's paths go on from here, so only the left one can have an end here.
            self.leader[b], self.last[a] = a, self.last[b]
            self.ids[a] = min(self.ids[a], self.ids[b])
            for counts in (self.members, self.children, self.leaves, self.saved):
                counts[a] += counts[b]
            self.waiting[a] += self.waiting[b]
            self.waiting[b] = []
        if self.paths:
            self.climb(self.find(0), -1)
        return self.rows


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """One row for each distinct path: its smallest conversation, their number, and the
    digest of their ids in order.  The ids pass through in order and none is kept."""
    ordered = paths.repartition("path").sortWithinPartitions("path", "c")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        names, types = ["path", "sizes", "c", "n", "ends"], [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]

        def packed() -> pa.RecordBatch:
            rows = [(path, sizes, c, n, sha.hexdigest()) for path, sizes, c, n, sha in done]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

        for batch in batches:
            path_of, sizes_of = batch.column("path"), batch.column("sizes")
            for i, c in enumerate(batch.column("c").to_pylist()):
                path = path_of[i].as_py()
                if current is not None and current[0] == path:
                    current[3] += 1
                    current[4].update(f",{c}".encode())
                    continue
                if current is not None:
                    done.append(current)
                current = [path, sizes_of[i].as_py(), c, 1, hashlib.sha256(str(c).encode())]
            if done:
                yield packed()
                done.clear()
        if current is not None:
            done.append(current)
            yield packed()

    return ordered.mapInArrow(gather, "path binary, sizes array<int>, c long, n long, ends string")


def conversation_trie(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node, a sequence of turns with which conversations begin:

    - conversation_col: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node
    - parent_<conversation_col>: that of the node one turn shorter, NULL for the root
    - n_convs: conversations that begin so; n_children: different turns that follow
    - n_leaves: nodes without children below the node or at it
    - saved_chars: characters that needn't be repeated if each node's last turn is kept once instead
      of once for each conversation, at the node and below
    - ends_sha256: SHA-256 of the ids, ascending and joined by commas, of the conversations that end here

    Turns are taken in order of their number, unnumbered ones first, equal numbers by role
    and text hash; equal rows count each.  NULL roles and texts are empty.  ``conversations`` may name
    further conversations, which have no turns.  Ids must be integers; rows without one are left out.
    Without any conversation there is no node.

    A task holds the hashes and sizes of a conversation's turns, about 20 bytes for each, but
    never its texts."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    coded = turns.select(F.col(conversation_col).cast("long").alias("c"), F.struct(
        F.col(turn_col).alias("t"), role.alias("r"), F.xxhash64(role, text).alias("h"), F.char_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col(conversation_col).cast("long").alias("c")), allowMissingColumns=True)
    # collect_list leaves out the NULL turn of a conversation without any; hashes of a fixed width keep prefixes together.
    codes = F.transform("turns", lambda t: F.lpad(F.hex(t["h"]), 2 * _TURN, "0"))
    paths = (coded.where("c is not null").groupBy("c").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("c", F.unhex(F.array_join(codes, "")).alias("path"), F.col("turns.size").alias("sizes")))
    root = new_run_dir(spark, "conversation_trie")
    _distinct_paths(paths).write.parquet(f"{root}/paths")
    distinct = spark.read.parquet(f"{root}/paths")
    size = distinct.agg(F.sum(F.octet_length("path") * 2 + 200)).first()[0] or 0
    (distinct.repartitionByRange(1 + size // RANGE_BYTES, "path").withColumn("range", F.spark_partition_id())
     .write.parquet(f"{root}/ranges"))
    ranges = spark.read.parquet(f"{root}/ranges")

    shared = F.arrow_udf(lambda a, b: pa.array([-1 if x is None or y is None else _shared(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32()), "int")
    order = Window.orderBy("range")  # one row for each range
    borders = (ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("range", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
               .select("range", shared("previous", "first").alias("before"), shared("last", "next").alias("after")))

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("path")
        forest = _Forest(*(table.column(c).to_pylist() for c in ("path", "sizes", "c", "n", "ends")),
                         table.column("before")[0].as_py(), table.column("after")[0].as_py())
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.int32()]
        names = [part.split()[0] for part in _NODE.split(", ")] + ["range"]
        rows = [(*row, table.column("range")[0].as_py()) for row in forest.grow()]
        return pa.Table.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    ranges.join(borders, "range").groupBy("range").applyInArrow(grow, _NODE + ", range int").write.parquet(f"{root}/nodes")
    nodes = spark.read.parquet(f"{root}/nodes")
    partial = nodes.where("key is not null")
    counts = ["n_convs", "n_children", "n_leaves", "saved"]
    whole = partial.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts],
                                                F.max("ends").alias("ends"), F.max("parent_key").alias("parent_key"))
    # A range's own copy of the ids keeps the many children of one node apart.
    ids = partial.select("range", "key").join(whole.select("key", F.col("conv_id").alias("id")), "key").withColumnRenamed("key", "parent_key")
    inner = nodes.where("key is null")
    columns = ["conv_id", "depth", "parent_id", *counts, "ends"]
    top = whole.join(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id")), "parent_key", "left")
    found = (inner.where("parent_key is null").select(columns)
             .unionByName(inner.where("parent_key is not null").drop("parent_id").join(ids.withColumnRenamed("id", "parent_id"), ["range", "parent_key"]).select(columns))
             .unionByName(top.select(columns)))
    return found.select(F.col("conv_id").alias(conversation_col), "depth", F.col("parent_id").alias(f"parent_{conversation_col}"), "n_convs",
                        "n_children", "n_leaves", F.col("saved").alias("saved_chars"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
