"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringlake.llm import conversations

SPACE = " \t\n\x0b\f\r"
MAY_START = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        left = text.strip(SPACE)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen
                      else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then of their letters."""
    faults = faults_of(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        fitting = [role for role in ("user", "assistant") if last in MAY_START[role[0]]]
        for role in fitting:
            heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], (*out, (role, ""))))
        if at < len(turns):
            (role, text), flaw = turns[at], faults[at] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                if last in MAY_START.get(role[:1], ()):
                    heapq.heappush(heap, (cost + flaw, audit + "K", at + 1, role[0], (*out, (role, text))))
                for other in fitting:
                    heapq.heappush(heap, (cost + 2 + flaw, audit + "R", at + 1, other[0], (*out, (other, text))))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repair_equals_search(spark):
    draw = random.Random(8)
    texts = ["Yes.", "No!", "And then", " ", "", "Why?\n", "über…", None, "Tea. "]
    rows = [(c, draw.choice([None, *range(6)]) if (c or 0) % 3 else n, draw.choice(["system", "user", "assistant", "tool", "", None]),
             draw.choice(texts)) for c in [*range(150), None] for n in range(draw.randrange(1, 9))]
    rows += [(900, 1, "user", "Again.")] * 40 + [(901, n, "user", f"{n}.") for n in range(70)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: r for r in conversations.summary(table).collect()}
    by = defaultdict(list)
    for c, turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        by[c].append((turn is not None, turn or 0, role, _sha(text), text))
    assert got.keys() == by.keys()
    for c, found in by.items():
        turns = [(role, text) for _, _, role, _, text in sorted(found)]
        cost, audit, out = cheapest(turns)
        faults, letters = faults_of(turns), [role[:1] for role, _ in turns]
        numbers = {turn for known, turn, *_ in found if known}
        assert got[c].asDict() == {
            "conv_id": c, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": _sha("\n".join(f"{r}:{t}" for r, t in out))}, turns


def test_repaired_turns_are_in_order(spark):
    # Made-up turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (2, 0, "assistant", "Hi."), (3, 0, "user", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = conversations.repair(table, conversations.decide(table)).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello."), (1, 2, "I", "assistant", ""),
        (2, 0, "I", "user", ""), (2, 1, "K", "assistant", "Hi.")]


@pytest.mark.parametrize("lengths", [(1, 3000, 1), (5000,), (1023, 1, 1025)])
def test_long_runs_equal_their_turns_one_by_one(lengths):
    symbols = np.array([3, 6, 9][:len(lengths)])
    whole = conversations.cheapest_edits(symbols, np.array(lengths))
    single = np.repeat(symbols, lengths)
    assert whole == conversations.cheapest_edits(single, np.ones(len(single), np.int64))


def test_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert conversations.summary(empty).count() == 0
    assert conversations.summary(empty.withColumn("turn", F.lit(None))).count() == 0
