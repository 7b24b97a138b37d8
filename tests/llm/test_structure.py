"""Repairs against a search through all edits of made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from vitalframe.llm import structure

SOUND = re.compile("(s?(ua)+)?")
BLANKS = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Cost, edits and repaired turns by trying edits in the order of (cost, edits)."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] or " " for r, _ in out)
        if (at, roles) in done:
            continue
        done.add((at, roles))
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, out
        if len(out) > 2 * len(rows) + 1 or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", at, (*out, (new, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, (*out, (new, text))))


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    numbers = [t for t, _, _ in turns if t is not None]
    rows, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(BLANKS)
        fault = ("blank" if not stripped else "duplicate" if (role, text) in seen
                 else None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
        rows.append((role, text, fault))
    roles = [r[:1] for r, _, _ in rows]
    cost, edits, out = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == k for _, _, f in rows) for k in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("block_bits", [12, 1])
def test_matches_a_search_through_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(structure, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    texts = ["Invented.", "Made up?", "Cut o", "", " \n", "Done! \t", "é。", "x" * 100 + "a.", "x" * 100 + "b."]
    conversations = {c: [(rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                          rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(80)}
    rows = [(c, t, r, x, 7) for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conversation long, turn long, role string, text string, place int")
    report, repaired = structure.repair(turns)
    lines = structure.digests(repaired, F.concat_ws(":", "role", "text"))
    empty = hashlib.sha256(b"").hexdigest()
    got = {r[0]: (*r[1:-1], r[-1] or empty) for r in report.join(lines, "conversation", "left").collect()}
    assert got == {c: plain_report(t) for c, t in conversations.items()}


def test_long_conversation_is_parsed_in_parts():
    letters = "".join(random.Random(1).choice("suaoSUA12") for _ in range(5000))
    whole = structure.conversation_edits([structure.block_cell(letters)])
    parts = structure.conversation_edits([structure.block_cell(letters[i:i + 700]) for i in range(0, 5000, 700)])
    assert (whole["cost"], whole["edits"]) == (parts["cost"], parts["edits"])
    assert len(whole["edits"].replace("I", "")) == 5000


def test_nulls_and_no_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Left out."), ("a", None, None, None), ("a", 4, "user", "Hello.")],
                                  "conversation string, turn int, role string, text string")
    report, repaired = structure.repair(turns)
    assert [tuple(r) for r in report.collect()] == [("a", 0, 1, 0, 0, 1, 5, "DKI")]
    assert [(r.role, r.text) for r in repaired.orderBy("place", "rank").collect()] == [("user", "Hello."), ("assistant", "")]
    report, repaired = structure.repair(turns.limit(0))
    assert report.count() == repaired.count() == 0
