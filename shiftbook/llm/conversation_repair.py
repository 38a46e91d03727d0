"""Cheapest repair of conversations whose turns were lost, doubled or mislabelled.

A repaired conversation is an optional system turn followed by pairs of a user's
and an assistant's turn, or nothing at all.  Turns are kept, given another role,
deleted or inserted, at the least total cost.

What may come next depends only on the last turn kept, so four states describe
any prefix: nothing yet, after a system turn, after a user's, after an assistant's.
Hirschberg's scheme finds the cheapest edits in linear space: costs are carried
forward from the beginning and backward from the end of a stretch, the cheapest
state in its middle splits it in two, and both halves are solved alike.  A long
conversation is cut into blocks.  A block's costs from each state to each other make
it a single step of the same scheme, which thus finds the states at all borders,
and then the blocks are solved apart from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.session import new_run_dir

BLOCK_BITS = 12  # a block has at most 4096 turns
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]  # state -> role initial -> state
_COMPLETE = (0, 3)
_INITIALS = "sua"
_FORCED, _CUT_SHORT = 2, 1


@dataclass(frozen=True)
class EditCosts:
    """All costs but ``truncated``, which a kept turn with a cut-off text adds, must be above 0."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _inserted(state: int, costs: EditCosts) -> Iterator[tuple[int, int, str]]:
    """(state, cost, edits) after no, one or two inserted turns; more lead nowhere new."""
    for times in range(3):
        yield state, times * costs.insert, "I" * times
        state = next(_NEXT[state][r] for r in ROLES if r in _NEXT[state])


@lru_cache(maxsize=64)
def _steps(costs: EditCosts) -> list[list[dict[int, tuple[int, str]]]]:
    """For each kind of turn and each state before it: the states after it with the
    least cost and, among equals, the least edits.  Inserted turns count to the next one."""
    kinds = []
    for kind in range(12):
        initial, fault = (_INITIALS + "?")[kind // 3], kind % 3
        step = []
        for before in range(4):
            reached = {}
            for state, cost, edits in _inserted(before, costs):
                options = [(state, costs.delete, "D")]
                if fault != _FORCED:
                    extra = costs.truncated * (fault == _CUT_SHORT)
                    options += [(after, extra, "K") for r, after in _NEXT[state].items() if r == initial]
                    options += [(after, costs.rerole + extra, "R") for r, after in _NEXT[state].items() if r in ROLES]
                for after, more, edit in options:
                    found = (cost + more, edits + edit)
                    reached[after] = min(found, reached.get(after, found))
            step.append(reached)
        kinds.append(step)
    return kinds


def _closings(costs: EditCosts) -> dict[int, tuple[int, str]]:
    """What completes a conversation that ends in each state."""
    return {before: min((cost, edits) for state, cost, edits in _inserted(before, costs) if state in _COMPLETE) for before in range(4)}


def _forward(steps: list, start: int) -> dict[int, tuple[int, int]]:
    """Least cost from ``start`` to each state after ``steps``, and the rank of its
    least edits among those of all states.  No state's edits begin with another's, so
    ranks are enough to compare whatever follows."""
    reached = {start: (0, 0)}
    for step in steps:
        best = {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in step[state].items():
                found = (cost + more, rank, edits)
                if after not in best or found < best[after]:
                    best[after] = found
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def _backward(steps: list, ends: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before ``steps`` to one of ``ends``, its own cost included."""
    for step in reversed(steps):
        costs = {}
        for state in range(4):
            onward = [cost + ends[after] for after, (cost, _) in step[state].items() if after in ends]
            if onward:
                costs[state] = min(onward)
        ends = costs
    return ends


def _states(steps: list, start: int, ends: dict[int, int]) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``ends``, the
    one with the least edits among equals."""
    if not steps:
        return []
    if len(steps) == 1:
        return [min((cost + ends[after], edits, after) for after, (cost, edits) in steps[0][start].items() if after in ends)[2]]
    half = len(steps) // 2
    there, onward = _forward(steps[:half], start), _backward(steps[half:], ends)
    middle = min((there[s][0] + onward[s], there[s][1], s) for s in there if s in onward)[2]
    return _states(steps[:half], start, {middle: 0}) + _states(steps[half:], middle, ends)


@lru_cache(maxsize=10_000)
def _transfer(kinds: bytes, costs: EditCosts) -> list[list[tuple[int, int, int]]]:
    """A block as one step: for each state before it (state after, cost, rank)."""
    steps = [_steps(costs)[k] for k in kinds]
    return [[(after, cost, rank) for after, (cost, rank) in sorted(_forward(steps, before).items())] for before in range(4)]


@lru_cache(maxsize=10_000)
def _edits(kinds: bytes, start: int, end: int, last: bool, costs: EditCosts) -> list[list[tuple[str, str | None]]]:
    """For each turn of a block its (edit, new role), inserted turns first.  The ``last``
    block also gets what completes the conversation."""
    steps, edits, state = [_steps(costs)[k] for k in kinds], [], start
    for step, after in zip(steps, _states(steps, start, {end: 0}), strict=True):
        todo = step[state][after][1]
        edits.append([])
        state = _apply(todo, state, after, edits[-1])
    if last:
        _apply(_closings(costs)[state][1], state, None, edits[-1])
    return edits


def _apply(todo: str, state: int, after: int | None, edits: list[tuple[str, str | None]]) -> int:
    for edit in todo:
        if edit in "IR":
            role = next(r for r in ROLES if r in _NEXT[state])
            state = _NEXT[state][role]
            edits.append((edit, ROLES[role]))
        else:
            edits.append((edit, None))
    return state if after is None else after


def _faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Equal rows as one with their number ``n``, and the first fault of each."""
    digest = F.md5(F.concat(F.coalesce(F.char_length("r"), F.lit(-1)), F.lit(":"), F.coalesce("r", F.lit("")), F.coalesce("x", F.lit(""))).cast("binary"))
    rows = (turns.select(F.col(conversation).alias("c"), F.col(turn).isNotNull().alias("numbered"), F.coalesce(F.col(turn), F.lit(0)).alias("t"),
                         F.col(role).cast("string").alias("r"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("x"))
            .where("c is not null").withColumn("digest", digest))
    # The turn where a text of this role stands first; a turn has one row for each digest.
    firsts = (rows.groupBy("c", "digest").agg(F.min(F.struct("numbered", "t")).alias("at"))
              .select("c", "at.numbered", "at.t", "digest", F.lit(True).alias("first")))
    distinct = rows.groupBy("c", "numbered", "t", "digest").agg(F.any_value("r").alias("r"), F.any_value("x").alias("x"), F.count("*").alias("n"))
    content = F.rtrim("x", F.lit(WHITE))
    fault = (F.when(content == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return distinct.join(firsts, ["c", "numbered", "t", "digest"], "left").select("c", "numbered", "t", "r", "x", "n", fault.alias("fault"))


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts(), conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation well formed, one row for each:
    (conversation_col, place, part, turn_col, role_col, text_col, fault, copies, edit, new_role).

    Turns are taken in order of their number, unnumbered ones first, equal numbers by
    role and text.  ``place`` and ``part`` put the edits of a conversation in order.
    ``edit`` is K (keep), R (give it ``new_role``), D (delete) or I (insert an empty
    turn of ``new_role``; the turn's own columns are NULL).  Among equally cheap
    repairs the one whose edits come first in the alphabet is taken.

    ``fault`` is the first that holds: ``blank`` text, ``duplicate`` of an earlier turn
    of the same role, ``truncated`` (the text doesn't end in a full stop, exclamation or
    question mark).  Blank turns and duplicates are always deleted.  Of ``copies`` rows
    that are equal in number, role and text the first gets the edit, the others are deleted.

    A NULL text is blank; a turn whose role begins with none of s, u and a can't be kept
    as it is.  Rows without a conversation are left out.  Other columns are ignored.  The ordered
    turns are written once to the shared work folder."""
    spark = turns.sparkSession
    initial = F.coalesce(F.nullif(F.instr(F.lit(_INITIALS), F.left("r", F.lit(1))), F.lit(0)), F.lit(len(_INITIALS) + 1)) - 1
    initial = F.when(F.coalesce(F.col("r"), F.lit("")) == "", len(_INITIALS)).otherwise(initial)
    severity = F.when(F.col("fault").isin(BLANK, DUPLICATE), _FORCED).when(F.col("fault") == TRUNCATED, _CUT_SHORT).otherwise(0)
    # Ranges split a long conversation over tasks; the beginning of a text is enough to tell them apart.
    order = ["c", "numbered", "t", "r"]
    path = new_run_dir(spark, "conversation_repair")
    (_faults(turns, conversation_col, turn_col, role_col, text_col).repartitionByRange(*order, F.left("x", F.lit(32))).sortWithinPartitions(*order, "x")
     .withColumn("place", F.monotonically_increasing_id()).withColumn("kind", (initial * 3 + severity).cast("int")).write.parquet(path))
    rows = spark.read.parquet(path)
    blocks = (rows.groupBy("c", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("turns")).withColumn("kinds", F.col("turns.kind")))

    @F.arrow_udf("array<array<struct<after int, cost bigint, rank int>>>")
    def transfer(kinds: pa.Array) -> pa.Array:
        return pa.array([[[{"after": a, "cost": c, "rank": r} for a, c, r in row] for row in _transfer(bytes(k), costs)] for k in kinds.to_pylist()],
                        pa.list_(pa.list_(pa.struct([("after", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32())]))))

    border = pa.struct([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])

    @F.arrow_udf("array<struct<block bigint, start int, end int, last boolean>>")
    def borders(chains: pa.Array) -> pa.Array:
        ends = {state: cost for state, (cost, _) in _closings(costs).items()}
        result = []
        for chain in chains.to_pylist():
            steps = [[{e["after"]: (e["cost"], e["rank"]) for e in row} for row in b["transfer"]] for b in chain]
            states = _states(steps, 0, ends)
            result.append([{"block": b["block"], "start": s, "end": e, "last": b is chain[-1]}
                           for b, s, e in zip(chain, [0] + states, states)])
        return pa.array(result, pa.list_(border))

    @F.arrow_udf("array<array<struct<edit string, new_role string>>>")
    def edits(kinds: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
        found = [_edits(bytes(k), s, e, z, costs) for k, s, e, z in zip(*(a.to_pylist() for a in (kinds, start, end, last)))]
        return pa.array([[[{"edit": e, "new_role": r} for e, r in turn] for turn in block] for block in found],
                        pa.list_(pa.list_(pa.struct([("edit", pa.string()), ("new_role", pa.string())]))))

    chains = (blocks.select("c", F.struct("block", transfer("kinds").alias("transfer")).alias("step"))
              .groupBy("c").agg(F.sort_array(F.collect_list(F.struct("step.block", "step.transfer"))).alias("chain"))
              .select("c", F.explode(borders("chain")).alias("at")).select("c", "at.*"))
    solved = (blocks.join(chains, ["c", "block"])
              .select(F.explode(F.arrays_zip(F.col("turns.place").alias("place"), edits("kinds", "start", "end", "last").alias("edits"))).alias("e"))
              .select(F.col("e.place").alias("place"), F.posexplode("e.edits").alias("part", "made")))
    own = F.col("made.edit") != "I"
    return rows.join(solved, "place").select(
        F.col("c").alias(conversation_col), "place", "part", F.when(own & F.col("numbered"), F.col("t")).alias(turn_col),
        F.when(own, F.col("r")).alias(role_col), F.when(own, F.col("x")).alias(text_col), F.when(own, F.col("fault")).alias("fault"),
        F.when(own, F.col("n")).alias("copies"), "made.edit", "made.new_role")


_DIGEST = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What is told of one conversation, from its edits in order."""

    def __init__(self, costs: EditCosts):
        self.costs, self.counts, self.audit, self.sha = costs, {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, [], hashlib.sha256()
        self.turns, self.first, self.turn, self.before, self.illegal, self.cost, self.any = 0, None, None, None, 0, 0, False

    def add(self, turn, role, text, fault, copies, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": self.costs.rerole, "D": self.costs.delete, "I": self.costs.insert}[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            if fault:
                self.counts[fault] += 1
            self.cost += self.costs.truncated * (fault == TRUNCATED and edit != "D")
            initial = (role or "")[:1]
            self.illegal += copies - 1 + (self.before is not None and self.before + initial not in ("su", "ua", "au"))
            self.before = initial
            if copies > 1:
                self.audit.append("D" * (copies - 1))
                self.cost += self.costs.delete * (copies - 1)
                self.counts[BLANK if fault == BLANK else DUPLICATE] += copies - 1
        if edit != "D":
            self.sha.update(("\n" * self.any + f"{new_role or role}:{text or ''}").encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest()


def summarize_repairs(edits: DataFrame, costs: EditCosts = EditCosts(), conversation_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation of ``repair_conversations``: missing turn numbers
    (``gaps``), rows with each fault, neighbours whose roles can't follow each other
    (``illegal``), ``cost``, all edits as one string (``audit``) and the SHA-256 of the
    repaired ``role:text`` lines.

    A digest needs a conversation's texts one after the other.  They pass through one
    task in order and none is kept, so a long conversation takes time but no memory."""
    kept = edits.select(F.col(conversation_col).alias("c"), "place", "part", turn_col, role_col,
                        F.when(F.col("edit") != "D", F.col(text_col)).alias("x"), "fault", "copies", "edit", "new_role")
    ordered = kept.repartition("c").sortWithinPartitions("c", "place", "part").drop("place", "part")
    id_type = ordered.schema["c"].dataType.simpleString()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [conversation_col] + [part.split()[0] for part in _DIGEST.split(", ")]
        types, current, summary, done = None, None, None, []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = types or [batch.schema.field(0).type] + [pa.int64()] * 6 + [pa.string()] * 2
            for key, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or key != current:
                    if summary is not None:
                        done.append((current, *summary.row()))
                    current, summary = key, _Summary(costs)
                summary.add(*edit)
            if done:
                yield packed()
                done.clear()
        if summary is not None:
            done.append((current, *summary.row()))
            yield packed()

    return ordered.mapInArrow(summarize, f"`{conversation_col}` {id_type}, {_DIGEST}")
