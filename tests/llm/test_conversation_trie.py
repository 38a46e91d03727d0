"""The trie of conversations against one built in a dictionary.  All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from shiftbook.llm import conversation_trie as module
from shiftbook.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n string, path int"


def _nodes(conversations: dict[int, list[tuple[str, str]]]):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        return (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(map(saved, children[node]))

    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node))
        yield (min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]), leaves(node), saved(node),
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("range_bytes", [1 << 23, 2000, 300])
def test_nodes_match_dictionary(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(module, "RANGE_BYTES", range_bytes)
    rng, rows = random.Random(range_bytes), []
    for c in range(90):
        for t in range(rng.choice([0, 1, 2, 4, 6])):
            rows.append((c, rng.choice([None, t]) if t == 0 else t, rng.choice(["user", "user", None]), rng.choice(["Yes", "Yes", "Yes", "Ünï 日本", "", None])))
    rows += [(200 + c, t, "user", "Same") for c in range(25) for t in range(3)] + [(None, 1, "user", "Lost")]
    rng.shuffle(rows)
    conversations = {c: [] for c in range(230)}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or 0)):
        conversations[c].append((role or "", text or ""))
    got = conversation_trie(spark.createDataFrame([r + (1, "clash", 2) for r in rows], SCHEMA).repartition(4), conversations=spark.range(230).toDF("conv_id"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(_nodes(conversations), key=lambda r: r[:2])


def test_empty_table_and_turnless_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    root = conversation_trie(empty, conversations=spark.range(7, 8).toDF("conv_id")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]
