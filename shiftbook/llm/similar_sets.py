"""Joining documents whose sets of word shingles are similar.

Two documents link when their Jaccard similarity reaches a threshold t.  Such a
pair shares at least t of either set, which is used three times:

1. Only a document with t of its shingles in other documents can have a link.
   Every shingle is counted; most documents are done after that.
2. The others are partitioned into groups of similar documents, and each group
   keeps the union of its documents' shingles.  Of two documents that link, the 1 - t
   rarest shingles of each have one in common, so only groups that share one in the
   token-group matrix are held against each other.
3. A document can't share more with another group's documents than with their union.
   A group is opened only to documents that have t of their shingles in its union;
   they are compared exactly with the group's own.  Links
   that connect nothing new are left out, so a group of alike documents returns
   a tree and not all pairs.

Documents with equal sets are one member throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm import occurrences
from shiftbook.llm.texts import sequences, span_hashes, text_slices, words
from shiftbook.operators.components import connected_components
from shiftbook.session import ensure_checkpoint_dir

#: Shingles in a group; a document that has more makes a group of its own.
GROUP_SHINGLES = 200_000
SMALL_BYTES = 32 << 20


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, the rows' distinct shingle hashes
    in one array, and where each row's begin and end."""
    for first, data, offsets in text_slices(texts):
        hashes, bounds = words(data, offsets, lower=True)
        at, keys = sequences(hashes, bounds, size)
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
        at = np.r_[at, bounds[short]]
        keys = np.r_[keys, span_hashes(hashes, bounds[short], bounds[short + 1])]
        row = np.searchsorted(bounds, at, "right") - 1
        order = np.lexsort((keys, row))
        row, keys = row[order], keys[order]
        new = np.r_[True, (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])][:len(keys)]
        row, keys = row[new], keys[new]
        yield first, keys, np.searchsorted(row, np.arange(len(offsets)))


def _counted(rows: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids, counts = np.unique(rows, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], names=["id", "shared"])


def _members(group: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    docs = group.values
    tokens = docs.field("tokens")
    return (np.asarray(docs.field("id")), np.asarray(docs.field("n")), np.asarray(tokens.flatten()),
            np.r_[0, np.cumsum(np.asarray(tokens.value_lengths()))])


def _within_reach(group: pa.Scalar, union: pa.Scalar, percent: int) -> pa.Array:
    """Documents of a group that have enough shingles in the union of another."""
    _, n, tokens, bounds = _members(group)
    common = np.add.reduceat(np.isin(tokens, np.asarray(union.values)), bounds[:-1], dtype=np.int64)
    return group.values.filter(pa.array(100 * common >= percent * n))


def _links(one: pa.Scalar, other: pa.Scalar, same: bool, percent: int) -> list[tuple[int, int]]:
    """Links between the documents of two groups that connect all that are linked."""
    ids, n, tokens, bounds = _members(one)
    if not same:
        ids2, n2, tokens2, bounds2 = _members(other)
        ids, n, tokens = np.r_[ids, ids2], np.r_[n, n2], np.r_[tokens, tokens2]
        bounds = np.r_[bounds, bounds2[1:] + bounds[-1]]
    first_other = 0 if same else len(ids) - len(ids2)
    _, tokens = np.unique(tokens, return_inverse=True)
    label, links = np.arange(len(ids)), []
    mark = np.zeros(tokens.max(initial=0) + 1, np.int64)
    for i in range(len(ids) if same else first_other):
        start = i + 1 if same else first_other
        if start == len(ids):
            break
        mark[tokens[bounds[i]:bounds[i + 1]]] = 1
        common = np.add.reduceat(mark[tokens[bounds[start]:]], bounds[start:-1] - bounds[start])
        mark[tokens[bounds[i]:bounds[i + 1]]] = 0
        linked = start + np.flatnonzero(100 * common >= percent * (n[i] + n[start:] - common))
        for j in linked[np.unique(label[linked], return_index=True)[1]]:
            if label[j] != label[i]:
                links.append((int(ids[i]), int(ids[j])))
                label[label == label[j]] = label[i]
    return links


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """(id_col, n_shingles, component_id), one row for each row of ``docs``.

    The set of a document is its distinct runs of ``shingle`` words, A-Z in lower
    case; one with fewer words has all of them as its only shingle.  Documents
    link when ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest id that links lead to, the document's own included.  A NULL or blank
    text has an empty set and no link.  Rows that share an id are one document;
    a row without an id has no component."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    @F.arrow_udf("struct<n long, sameness binary>")
    def described(texts: pa.Array) -> pa.Array:
        n, sameness = [], []
        for _, keys, bounds in _sets(texts, shingle):
            n.append(np.diff(bounds))
            sameness += [hashlib.blake2b(keys[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n or [np.zeros(0, np.int64)]), pa.int64()),
                                           pa.array(sameness, pa.binary())], names=["n", "sameness"])

    sized = docs.select("id", described.asNondeterministic()("text").alias("d")).select("id", "d.*").checkpoint()
    equal = sized.where("n > 0 and id is not null").groupBy("sameness", "n").agg(F.min("id").alias("member"))
    buckets = occurrences.bucket_count(docs, "text")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            for first, keys, bounds in _sets(batch["text"], shingle):
                rows = np.repeat(ids[first:first + len(bounds) - 1], np.diff(bounds))
                yield from occurrences.pack(rows, np.zeros(len(rows), np.int32), keys, keys >> np.uint64(20), buckets, True)

    with_id = docs.where("id is not null")
    shared = occurrences.repeats(with_id.mapInArrow(asked, occurrences.PACKED), buckets, True, _counted, "id long, shared long")
    open_sets = equal.join(shared, F.col("member") == F.col("id")).where(F.col("shared") * 100 >= F.col("n") * percent).select("id").checkpoint()
    # Few ids are sent to the texts; many are joined by a shuffle.
    if open_sets.count() * 16 <= SMALL_BYTES:
        open_sets = F.broadcast(open_sets)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, bounds in _sets(batch["text"], shingle):
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"][first:first + len(bounds) - 1], pa.array(np.diff(bounds), pa.int64()), sets],
                                                 names=["id", "n", "tokens"])

    members = (with_id.join(open_sets, "id", "left_semi")
               .mapInArrow(listed, "id long, n long, tokens array<long>").dropDuplicates(["id"]).checkpoint())
    links = _group_links(members, percent).checkpoint()
    joined = connected_components(links, "a", "b")
    found = equal.join(joined, F.col("member") == F.col("node"), "left").select(
        "sameness", "n", F.coalesce("component", "member").alias("component"))
    return (sized.join(found, ["sameness", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def _group_links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all similar members."""
    tokens = members.select("id", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    # Shingles of one member only count in its size n; the rest are kept, the rarest first.
    ranked = (tokens.join(common, "token").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("held_by", "token"))).alias("ranked"))
              .where(F.size("ranked") * 100 >= F.col("n") * percent)
              .select("id", "n", F.col("ranked.token").alias("tokens"), F.array_min("ranked.token").alias("key")))
    loads = ranked.groupBy("key").agg(F.ceil(F.sum(F.size("tokens")) / GROUP_SHINGLES).alias("parts"))
    grouped = (ranked.join(loads, "key")
               .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
               .withColumn("group", F.struct("key", "part")).drop("key", "part", "parts").checkpoint())
    groups = grouped.groupBy("group").agg(F.collect_list(F.struct("id", "n", "tokens")).alias("docs"))
    missing = F.floor(F.col("n") * (100 - percent) / 100) - (F.col("n") - F.size("tokens"))
    matrix = (grouped.select("group", F.explode(F.slice("tokens", 1, F.greatest(missing, F.lit(0)).cast("int") + 1)).alias("token"))
              .distinct())
    pairs = (matrix.select(F.col("group").alias("one"), "token")
             .join(matrix.select(F.col("group").alias("other"), "token"), "token")
             .where("one <= other").select("one", "other").distinct())

    @F.arrow_udf("array<struct<a long, b long>>")
    def opened(one: pa.Array, other: pa.Array, same: pa.Array) -> pa.Array:
        return pa.array([[{"a": a, "b": b} for a, b in _links(x, y, s.as_py(), percent)]
                         for x, y, s in zip(one, other, same, strict=True)],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    @F.arrow_udf("array<struct<id long, n long, tokens array<long>>>")
    def reaching(group: pa.Array, union: pa.Array) -> pa.Array:
        found = [_within_reach(x, y, percent) for x, y in zip(group, union, strict=True)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                        pa.concat_arrays([pa.array([], group.type.value_type), *found]))

    # Taken from the groups, so that their shuffle serves both.
    unions = groups.select("group", F.array_distinct(F.flatten("docs.tokens")).alias("union"))
    held = pairs.join(groups.toDF("one", "docs"), "one")
    across = (held.where("one < other").join(unions.toDF("other", "union"), "other")
              .select("one", "other", reaching.asNondeterministic()("docs", "union").alias("docs")).where(F.size("docs") > 0))
    return (held.where("one = other").select("one", "other", "docs").unionByName(across).join(groups.toDF("other", "more"), "other")
            .select(F.explode(opened.asNondeterministic()("docs", "more", F.expr("one = other"))).alias("link")).select("link.*"))
