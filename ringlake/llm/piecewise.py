"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts beside it.  Each piece gives one character of the signature.  The
block size, a power of two, sets how rare cuts are; a fingerprint holds the
signatures at two block sizes in turn, "block:signature:signature at twice the
block", so that texts of somewhat different length remain comparable.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.llm import common

BATCH_BYTES = 4 << 20
RANGE_BYTES = 32 << 20
WINDOW = 7
SIGNATURE = 64
SMALLEST_BLOCK = 2
COMMON_RUN = 4
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones.  An empty text's is "4::"."""
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    starts = np.cumsum(sizes) - sizes
    rolled = data[:max(0, len(data) - WINDOW + 1)].copy()
    for i in range(1, WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += data[i:len(rolled) + i]
    rolled *= np.uint32(0x9E3779B1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(rolled ^ (rolled >> np.uint32(15)), dtype=np.uint64)))
    cuts = np.flatnonzero(rolled < np.uint32(1 << (32 - SMALLEST_BLOCK)))
    values = rolled[cuts]
    low, high = np.searchsorted(cuts, starts), np.searchsorted(cuts, starts + sizes - WINDOW + 1)

    def signature(i: int, block: int, at: np.ndarray, value: np.ndarray) -> bytes:
        """Characters of the pieces; the last one stands for all that is left."""
        inner = at[value < np.uint32(1 << (32 - block))][:SIGNATURE - 1] + 1
        edges = sums[np.concatenate(([starts[i]], inner, [starts[i] + sizes[i] - WINDOW + 1]))]
        return _ALPHABET[(np.diff(edges) * _ODD) >> np.uint64(58)].tobytes()

    found = []
    for i, size in enumerate(sizes.tolist()):
        block = max(SMALLEST_BLOCK, (max(size, 1) // SIGNATURE).bit_length())
        if size < WINDOW:
            code = _ALPHABET[[zlib.crc32(coded[i]) & 63]].tobytes() if size else b""
            found.append(f"{1 << block}:{code.decode()}:{code.decode()}")
            continue
        at, value = cuts[low[i]:high[i]], values[low[i]:high[i]]
        one = signature(i, block, at, value)
        while len(one) < SIGNATURE // 2 and block > SMALLEST_BLOCK:
            block -= 1
            one = signature(i, block, at, value)
        found.append(f"{1 << block}:{one.decode()}:{signature(i, block + 1, at, value).decode()}")
    return found


def _matrix(signatures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(s.ljust(SIGNATURE, b"\0") for s in signatures)
    return np.frombuffer(joined, np.uint8).reshape(-1, SIGNATURE), np.fromiter(map(len, signatures), np.int64, len(signatures))


def _share_run(a: np.ndarray, b: np.ndarray, run: int) -> np.ndarray:
    """Which pairs of signatures have `run` characters in a row in common."""
    runs = []
    for side, chars in enumerate((a, b)):
        code = np.zeros((len(a), SIGNATURE - run + 1), np.uint64)
        whole = np.ones(code.shape, bool)
        for i in range(run):
            part = chars[:, i:i + code.shape[1]]
            code, whole = code * np.uint64(256) + part, whole & (part > 0)
        runs.append(np.where(whole, code * np.uint64(2) + np.uint64(side), np.uint64(side << 50)))
    ordered = np.sort(np.concatenate(runs, axis=1), axis=1)
    return ((np.diff(ordered, axis=1) == 1) & (ordered[:, :-1] % 2 == 0)).any(axis=1)


def _signature_likeness(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """1 minus the edit distance (insertions and deletions) over both lengths; 0 without a common run.

    The run has COMMON_RUN characters, or a quarter of the shorter signature if
    that is less: half of a short text has too few pieces for a longer one.
    """
    (a, long_a), (b, long_b) = _matrix(left), _matrix(right)
    state = np.full(len(a), ~np.uint64(0))
    for i in range(int(long_b.max(initial=0))):
        same = (a == b[:, i:i + 1]) & (b[:, i:i + 1] > 0)
        hits = state & np.packbits(same, axis=1, bitorder="little").view("<u8")[:, 0]
        state = (state + hits) | (state - hits)
    shared = np.bitwise_count(~state)
    likeness = 2.0 * shared / np.maximum(long_a + long_b, 1)
    needed = np.minimum(np.minimum(long_a, long_b) // 4, COMMON_RUN)
    # A run of one is there whenever the likeness is not 0.
    meet = np.ones(len(a), bool)
    for run in range(2, COMMON_RUN + 1):
        at = np.flatnonzero(needed == run)
        meet[at] = _share_run(a[at], b[at], run)
    equal = (a == b).all(axis=1)
    return np.where(equal, 1.0, np.where(meet, likeness, 0.0))


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike fingerprints are, pair by pair, from 0 to 1; 0 if no signatures share a block size."""
    result = np.zeros(len(left))
    pairs: list[tuple[int, bytes, bytes]] = []
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            result[i] = 1.0
            continue
        (p, a, a2), (q, b, b2) = x.encode().split(b":"), y.encode().split(b":")
        p, q = int(p), int(q)
        if p == q:
            pairs += [(i, a, b), (i, a2, b2)]
        elif p == 2 * q:
            pairs.append((i, a, b2))
        elif q == 2 * p:
            pairs.append((i, a2, b))
    if pairs:
        at, one, other = zip(*pairs)
        np.maximum.at(result, np.array(at), _signature_likeness(list(one), list(other)))
    return result


def edited(text: str, following: str) -> str:
    """text with its last half replaced by as many first characters of the following text (or all it has)."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str]) -> list[list]:
    """The columns of _ROWS for texts, each with the text that follows it."""
    changed = [edited(t, f) for t, f in zip(texts, following)]
    own, new, after = fingerprints(texts), fingerprints(changed), fingerprints(following[-1:])
    after = own[1:] + after if following[:-1] == texts[1:] else fingerprints(following)
    return [ids, list(map(len, texts)), [hashlib.sha256(t.encode()).hexdigest() for t in changed], own, new,
            likeness(own, new).tolist(), likeness(own, after).tolist()]


def _in_ranges(rows: DataFrame, parts: int) -> DataFrame:
    """rows (id, text) in ranges of descending id, each sorted; rows of one id lie in the order of their texts' hashes.

    Spark samples the values that it cuts ranges by and holds them on the
    driver, so no text is among them.
    """
    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order, "text")


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fingerprint each text, its edited text and the next one, in descending order of id (first after last).

    A null text counts as empty; a null id comes last.  One shuffle lays out
    ranges of ids; the last text of each then meets the first one of the next range.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    ranged = _in_ranges(rows, common.blocks(docs, text, range_bytes))
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    names = [f.split()[0] for f in _ROWS.split(", ")] + ["part", "head", "tail"]

    def batch_of(columns: list[list]) -> pa.RecordBatch:
        full = columns + [[None] * len(columns[0])] * (len(names) - len(columns))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(full, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, head = [], [], None
        for batch in common.by_bytes(batches, "text", BATCH_BYTES):
            ids += batch.column(0).to_pylist()
            texts += batch.column(1).to_pylist()
            head = texts[0] if head is None else head
            if len(texts) > 1:
                yield batch_of(_compared(ids[:-1], texts[:-1], texts[1:]))
                ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield batch_of([ids, [0], *[[None]] * 5, [TaskContext.get().partitionId()], [head], texts])

    found = common.saved(ranged.mapInArrow(run, f"{_ROWS}, part int, head string, tail string"), "piecewise")
    ends = found.where("part is not null")
    # Only the numbers of the ranges meet in one task.
    everywhere = Window.orderBy("part")
    following = ends.select("part", F.lead("part").over(everywhere).alias("after"), F.first("part").over(everywhere).alias("least"))
    following = following.select("part", F.coalesce("after", "least").alias("next"))
    joined = (ends.select("doc_id", "tail", "part").join(following, "part")
              .join(ends.select(F.col("part").alias("next"), "head"), "next").select("doc_id", "tail", "head"))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _compared(*(batch.column(i).to_pylist() for i in range(3)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names[:7])

    return found.where("part is null").drop("part", "head", "tail").unionByName(joined.mapInArrow(last, _ROWS))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, with their likeness."""
    return compare_with_next(common.table(spark, data_dir, "documents"))
