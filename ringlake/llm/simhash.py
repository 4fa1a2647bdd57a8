"""Near-duplicate groups by SimHash fingerprints, with pigeonring filtering.

Two fingerprints of 64 bits, cut into d+1 segments on a ring, differ in at
most d bits only if some segment starts a chain in which the first l segments
differ in at most l*d/(d+1) bits, for every l: the first not at all, the first
two in one bit at most, and so on.  Fingerprints therefore meet under keys made
of one whole segment and three quarters of the next one; longer chains are
checked before the full distance.  The number of keys grows with the number of
distinct fingerprints, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.llm.components import components

BATCH_BYTES = 8 << 20
SHINGLE_WORDS = 3
MOST_BITS = 3


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words.

    Words are the runs between ASCII white space, with A-Z in lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """docs with its text column replaced by fingerprint (long); a null text counts as empty."""
    schema = common.with_fields(docs.schema, "fingerprint long", drop=[text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            values = [text_fingerprint(t, shingle_words) for t in common.texts_of(batch, text)]
            yield common.with_columns(batch, schema.names, {"fingerprint": pa.array(values, pa.int64())})

    return docs.mapInArrow(run, schema)


def _segments(most_bits: int) -> list[tuple[int, int]]:
    """(start, width) of the ring's segments."""
    cuts = [round(64 * i / (most_bits + 1)) for i in range(most_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _rotated(value, start: int):
    """An array of 64-bit values turned so that bit `start` comes first."""
    return (value >> np.uint64(start)) | (value << np.uint64(64 - start)) if start else value


def _keys(fingerprint: Column, most_bits: int) -> Column:
    """The keys under which a fingerprint meets all others within most_bits, as array of (chain, part)."""
    ring, keys = _segments(most_bits), []
    for i, (start, width) in enumerate(ring):
        turned = (F.shiftrightunsigned(fingerprint, start).bitwiseOR(F.shiftleft(fingerprint, 64 - start))
                  if start else fingerprint)
        following = ring[(i + 1) % len(ring)][1]
        for quarter in range(4):
            low, high = (width + following * q // 4 for q in (quarter, quarter + 1))
            mask = ((1 << (width + following)) - 1) & ~((1 << high) - (1 << low))
            mask -= (mask >> 63) << 64
            keys.append(F.struct(F.lit(i * 4 + quarter).cast("byte").alias("chain"),
                                 turned.bitwiseAND(F.lit(mask).cast("long")).alias("part")))
    return F.array(*keys)


def _within(a: np.ndarray, b: np.ndarray, chain: np.ndarray, most_bits: int) -> np.ndarray:
    """Which pairs keep to the budgets of their chain and to the full distance."""
    ring, differing, good = _segments(most_bits), a ^ b, np.zeros(len(a), bool)
    for i, (start, _) in enumerate(ring):
        at = np.flatnonzero(chain // 4 == i)
        turned, width = _rotated(differing[at], start), 0
        for length in range(1, len(ring) + 1):
            width += ring[(i + length - 1) % len(ring)][1]
            near = np.bitwise_count(turned & np.uint64((1 << width) - 1)) <= length * most_bits // len(ring)
            at, turned = at[near], turned[near]
        good[at] = True
    return good


def _spanning_links(chain: np.ndarray, part: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Pairs that connect what is linked within runs of one key; fewer pairs than fingerprints."""
    parent = np.arange(len(prints))

    def roots(at: np.ndarray) -> np.ndarray:
        while (up := parent[at]).tolist() != at.tolist():
            at = up
        return at

    at, offset = np.arange(len(prints)), 1
    while True:
        at = at[at + offset < len(prints)]
        at = at[(part[at] == part[at + offset]) & (chain[at] == chain[at + offset])]
        if not len(at):
            break
        one, other = roots(at), roots(at + offset)
        apart = at[one != other]
        apart = apart[_within(prints[apart], prints[apart + offset], chain[apart], most_bits)]
        for i in apart.tolist():
            a, b = int(roots(np.array([i]))[0]), int(roots(np.array([i + offset]))[0])
            parent[max(a, b)] = min(a, b)
        offset += 1
    top = roots(np.arange(len(prints)))
    moved = np.flatnonzero(top != np.arange(len(prints)))
    return np.stack((prints[top[moved]], prints[moved])).view(np.int64)


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints whose connected groups are those of all pairs within most_bits."""
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), most_bits)).alias("key"))
    keyed = keyed.select("key.chain", "key.part", "fingerprint")
    ordered = keyed.repartition("chain", "part").sortWithinPartitions("chain", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int8), np.empty(0, np.int64), np.empty(0, np.uint64)]

        def found(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _spanning_links(*rows, most_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            chain, part, fingerprint = (batch.column(i).to_numpy() for i in range(3))
            rows = [np.concatenate(x) for x in zip(held, (chain, part, fingerprint.view(np.uint64)))]
            last = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])
            done = len(last) - int(last.sum())
            held = [x[done:] for x in rows]
            if done:
                yield found([x[:done] for x in rows])
        yield found(held)

    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row: the smallest id reachable over links of near fingerprints.

    Rows without words have fingerprint 0 and are linked like any other; rows
    may repeat.  A row whose id is null keeps a null component_id unless its
    group holds an id.
    """
    if not 1 <= most_bits <= 15:
        raise ValueError("most_bits must lie between 1 and 15")
    rows = common.saved(with_fingerprints(docs.select(id_column, text), text, shingle_words), "fingerprints")
    nodes = common.saved(rows.groupBy("fingerprint").agg(F.min(id_column).alias("least"), F.count("*").alias("n")),
                         "fingerprint-groups")
    groups = components(links(nodes.select("fingerprint"), most_bits))
    members = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "least", "n", F.col("component"))
    grouped = members.where("component is not null")
    least = grouped.groupBy("component").agg(F.min("least").alias("first"))
    linked = grouped.join(least, "component").select("fingerprint", "first")
    copies = members.where("component is null and n > 1").select("fingerprint", F.col("least").alias("first"))
    return (rows.join(linked.unionByName(copies), "fingerprint", "left")
            .select(id_column, "fingerprint", F.coalesce("first", id_column).alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(common.table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
