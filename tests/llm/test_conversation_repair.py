"""Repair of conversations against a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from shiftbook.llm import conversation_repair
from shiftbook.llm.conversation_repair import EditCosts, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string, n int, kind int"
WELL_FORMED = re.compile("(s?(ua)+)?")


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        words = re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", text or "")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _search(turns, faults, costs):
    """The cheapest edits and the repaired lines, by trying edits in order of (cost, edits)."""
    heap, tried = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, edits, "\n".join(lines)
        if (edits, at, roles) in tried or not WELL_FORMED.fullmatch(roles) and not WELL_FORMED.fullmatch(roles + "a") and roles != "s":
            continue
        tried.add((edits, at, roles))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + costs.insert, edits + "I", at, roles + role[0], lines + (f"{role}:",)))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(heap, (cost + costs.delete, edits + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                for role, edit, price in ((own, "K", 0), ("user", "R", costs.rerole), ("assistant", "R", costs.rerole)):
                    if role:
                        heapq.heappush(heap, (cost + price + costs.truncated * (faults[at] == "truncated"), edits + edit, at + 1,
                                              roles + role[0], lines + (f"{role}:{text}",)))


@pytest.mark.parametrize("costs, block_bits", [(EditCosts(), 12), (EditCosts(), 1), (EditCosts(4, 7, 3, 2), 1), (EditCosts(2, 2, 1, 1), 2)])
def test_repairs_match_search(spark, monkeypatch, costs, block_bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", block_bits)
    rng, rows = random.Random(block_bits), []
    texts = ["Hello.", "Why?", "no end", "Yes! ", "", " \n", None, "Ünï.\x85", "So."]
    for conversation in range(60):
        for _ in range(rng.randint(1, 7)):
            row = (conversation, rng.choice([None, *range(1, 9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append((None, 1, "user", "Lost."))
    edits = repair_conversations(spark.createDataFrame([r + ("clash", 1, 2) for r in rows], SCHEMA).repartition(5), costs)
    got = {r.conv_id: r for r in summarize_repairs(edits, costs).collect()}
    assert sorted(got) == list(range(60))
    for conversation, r in got.items():
        turns = sorted([(t, role, text or "") for c, t, role, text in rows if c == conversation],
                       key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "", x[2].encode()))
        faults = _faults(turns)
        cost, audit, repaired = _search(turns, faults, costs)
        numbers = [t for t, _, _ in turns if t is not None]
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversation_spans_blocks(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", "clash", 1, 2) for i in range(1, 20_001) if i != 7000]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).cache()
    assert edits.where("edit <> 'K'").count() == 1
    assert summarize_repairs(edits).first().gaps == 1
    assert edits.selectExpr("shiftright(place, 12)").distinct().count() > 1


def test_no_conversations(spark):
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and summarize_repairs(empty).count() == 0
