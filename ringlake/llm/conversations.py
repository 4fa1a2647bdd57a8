"""Conversation repair: the cheapest edits that make the roles of a conversation alternate.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user turn and an assistant turn.  Blank and repeated turns must go;
every other turn may be kept, given another role or deleted, and empty turns
may be inserted.

Each turn is a symbol of its role and fault.  Equal consecutive symbols form a
run.  What a symbol does to the cost of the rest of the conversation is a small
min-plus matrix, so a run of any length is passed by a few of the matrix's
binary powers, which are computed once.  The choices are then unrolled from the
first turn on.

A first pass reads only digests of the texts and decides the edits; a second
one reads the texts in order and applies them, without ever holding a whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm import common

KEEP, INSERT, CHANGE_ROLE, DELETE, LEAVE_TRUNCATED = 0, 2, 2, 3, 1
WHITE_SPACE = " \t\n\x0b\f\r"

# What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
STATES = ("", "s", "u", "a")
COMPLETE = (0, 3)
NEXT = (2, 2, 3, 2)
ROLE = {2: "user", 3: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

# A symbol is 3 * place of the role's first letter in STATES (0: any other) + fault.
SOUND, TRUNCATED, MUST_GO = range(3)
NEVER = 1 << 40
# Longer runs are unrolled in parts.
PART = 1024

DECISIONS = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to treat a turn, in the order of the edits' letters."""
    role, fault = divmod(symbol, 3)
    found = [("D", DELETE, state)]
    if fault != MUST_GO:
        flaw = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        if role and (role == NEXT[state] or role == 1 and state == 0):
            found.append(("K", KEEP + flaw, role))
        found.append(("R", CHANGE_ROLE + flaw, NEXT[state]))
    return found


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum((left[:, :, None] + right[None]).min(axis=1), NEVER)


def _insertions() -> np.ndarray:
    """Cost of getting from one state to another by inserted turns alone."""
    once = np.where(np.eye(4, dtype=bool), 0, NEVER)
    once[range(4), NEXT] = np.minimum(once[range(4), NEXT], INSERT)
    return _product(_product(once, once), once)


@lru_cache(maxsize=None)
def power(symbol: int, bit: int) -> np.ndarray:
    """The min-plus transition of 2**bit equal turns."""
    if bit:
        return _product(power(symbol, bit - 1), power(symbol, bit - 1))
    turn = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, then in options(symbol, state):
            turn[state, then] = min(turn[state, then], cost)
    return _product(_insertions(), turn)


def _before(symbol: int, length: int, rest: np.ndarray) -> np.ndarray:
    """Least cost from each state, before a run, when it is `rest` after it."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            rest = np.minimum((power(symbol, bit) + rest).min(axis=1), NEVER)
    return rest


def cheapest_edits(symbols: np.ndarray, lengths: np.ndarray) -> tuple[int, str]:
    """Least cost and the edits' letters for runs of symbols; of equally cheap edits, those first in ASCII order."""
    parts = [(int(s), min(PART, int(n) - at)) for s, n in zip(symbols, lengths) for at in range(0, int(n), PART)]
    rest = np.empty((len(parts) + 1, 4), np.int64)
    rest[-1] = _insertions()[:, COMPLETE].min(axis=1)
    for i in range(len(parts) - 1, -1, -1):
        rest[i] = _before(*parts[i], rest[i + 1])
    edits, state = [], 0
    for i, (symbol, length) in enumerate(parts):
        after = [rest[i + 1]]
        for _ in range(length):
            after.append(_before(symbol, 1, after[-1]))
        for at in range(length, 0, -1):
            state = _unrolled(symbol, state, after[at].tolist(), after[at - 1].tolist(), edits)
    while state not in COMPLETE:
        edits.append("I")
        state = NEXT[state]
    return int(rest[0][0]), "".join(edits)


def _unrolled(symbol: int, state: int, now: list[int], then: list[int], edits: list[str]) -> int:
    """Add the edits up to and with this turn's own; returns the state after it."""
    while True:
        ways = [(edit, to) for edit, cost, to in options(symbol, state) if cost + then[to] == now[state]]
        if now[state] == INSERT + now[NEXT[state]] and (not ways or ways[0][0] > "I"):
            edits.append("I")
            state = NEXT[state]
            continue
        edits.append(ways[0][0])
        return ways[0][1]


def illegal_pairs(symbols: np.ndarray, lengths: np.ndarray) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = [STATES[s // 3] for s in symbols.tolist()]
    return int((lengths - 1).sum()) + sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, pa.RecordBatch, bool]]:
    """(conversation, its next rows, whether they are its first) of rows sorted by their first column."""
    last, started = None, False
    for batch in batches:
        ids = batch.column(0).to_pylist()
        at = 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[at]:
                yield ids[at], batch.slice(at, end - at), not started or ids[at] != last
                last, started, at = ids[at], True, end


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    rows: list[pa.RecordBatch] = []
    conversation = None
    for conversation, part, first in _groups(batches):
        if first and rows:
            done.append(_decision(last, rows))
            rows = []
            if len(done) >= 4096:
                yield _decided(done)
                done = []
        rows.append(part.select(["turn", "role", "fault", "times", "first"]))
        last = conversation
    if rows:
        done.append(_decision(last, rows))
    yield _decided(done)


def _decision(conversation, rows: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(rows)
    turns = table["turn"].drop_null().to_numpy()
    role, fault, times, first = (table[name].to_numpy() for name in ("role", "fault", "times", "first"))
    blank = fault == MUST_GO
    # Of equal turns the first one found may stay; the others are duplicates.
    stays = first & ~blank
    symbols = np.stack((role * 3 + fault, role * 3 + MUST_GO), axis=1).ravel()
    lengths = np.stack((stays.astype(np.int64), times - stays), axis=1).ravel()
    symbols, lengths = symbols[lengths > 0], lengths[lengths > 0]
    starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    symbols, lengths = symbols[starts], np.add.reduceat(lengths, starts)
    gaps = int(turns[-1] - turns[0]) + 1 - (1 + np.count_nonzero(np.diff(turns))) if len(turns) else 0
    cost, audit = cheapest_edits(symbols, lengths)
    return (conversation, int(gaps), int(times[blank].sum()), int((times - stays)[~blank].sum()),
            int((stays & (fault == TRUNCATED)).sum()), illegal_pairs(symbols, lengths), cost, audit)


def _decided(done: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in DECISIONS.split(", ")]
    types = [None, *[pa.int64()] * 6, pa.string()]
    columns = list(zip(*done)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def turns_of(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with a digest of the text; a null role or text counts as one space."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                text.alias("text"), F.sha2(text, 256).alias("digest"))


def _fault(text: Column) -> Column:
    visible = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(visible == "", MUST_GO).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def decide(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cheapest edits with their cost.

    Turns are taken by turn, nulls first, then by role and a digest of the
    text.  gaps counts missing turn numbers.  Each turn counts under its first
    fault: blank, duplicate (role and text occurred before) or truncated (no
    end mark).  illegal counts neighbouring turns whose roles may not follow
    each other.  audit has a letter per edit: Keep, change Role, Delete, Insert.
    Repeated rows are repeated turns; a null conv_id is a conversation; an
    empty table gives no rows.
    """
    turns = turns_of(conversations)
    order = F.struct(F.col("turn").isNotNull(), "turn")
    # Repeated rows are counted before they are shuffled.
    rows = turns.withColumn("fault", _fault(F.col("text"))).groupBy("conv_id", "turn", "role", "digest", "fault").agg(
        F.count(F.lit(1)).alias("times"))
    said = ["conv_id", "role", "digest"]
    earliest = rows.groupBy(*said).agg(F.min(order).alias("earliest"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in said]
    letter = F.position(F.substring("a.role", 1, 1), F.lit("sua"))
    marked = rows.alias("a").join(earliest.alias("b"), same).select(
        "a.conv_id", "a.turn", F.when(F.col("a.role") == "", 0).otherwise(letter).cast("long").alias("role"), "a.fault", "a.times",
        (F.struct(F.col("a.turn").isNotNull(), "a.turn") == F.col("b.earliest")).alias("first"),
        F.col("a.role").alias("role_text"), "a.digest")
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_text", "digest")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_decide, DECISIONS.format(id=kind))


def repair(conversations: DataFrame, decisions: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), edit, role, text.

    A task holds whole conversations one after the other, with their turns in
    order.  Inserted turns have an empty text.
    """
    edits = decisions.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                             F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = edits.unionByName(turns_of(conversations).withColumn("kind", F.lit(1)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, 0, 0
        names = ["conv_id", "place", "edit", "role", "text"]
        for conversation, part, first in _groups(common.by_bytes(batches, "text", 4 << 20)):
            out = []
            roles, texts = (part.column(part.schema.get_field_index(n)).to_pylist() for n in ("role", "text"))
            if first:
                edits, at, state, place = texts[0], 0, 0, 0
                roles, texts = roles[1:], texts[1:]
            for role, text in [*zip(roles, texts), (None, None)]:
                while edits[at:at + 1] == "I":
                    state = NEXT[state]
                    out.append((conversation, place, "I", ROLE[state], ""))
                    at, place = at + 1, place + 1
                if role is None:
                    break
                edit, at = edits[at], at + 1
                if edit == "D":
                    continue
                state = STATES.index(role[0]) if edit == "K" else NEXT[state]
                out.append((conversation, place, edit, role if edit == "K" else ROLE[state], text))
                place += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [part.schema.types[0], pa.int64(), *[pa.string()] * 3])], names=names)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines "role:text", for turns as `repair` orders them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, digest = [], [], None
        for conversation, part, first in _groups(batches):
            if first:
                if digest:
                    found.append(digest.hexdigest())
                ids.append(conversation)
                digest = hashlib.sha256()
            lines = [f"{role}:{text}" for role, text in zip(part.column(3).to_pylist(), part.column(4).to_pylist())]
            digest.update(("" if first else "\n").encode() + "\n".join(lines).encode())
        if digest:
            found.append(digest.hexdigest())
        yield pa.RecordBatch.from_pydict({"conv_id": ids, "repaired_sha256": pa.array(found, pa.string())})

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def summary(conversations: DataFrame) -> DataFrame:
    """The decisions for each conversation with repaired_sha256, the digest of what the edits leave of it."""
    decisions = common.saved(decide(conversations), "conversation-edits")
    found = digests(repair(conversations, decisions)).withColumnRenamed("conv_id", "_id")
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return decisions.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", empty))
