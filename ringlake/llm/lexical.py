"""Ranked lexical search with exact results, over posting lists in geometric blocks.

The index is made of segments of documents.  Within a segment, the posting list
of each term is divided into blocks of similar documents, and each block has a
summary: for every term, the largest impact that the term has in any of the
block's documents.  A query adds up its terms' entries of a summary.  No
document of the block can score higher, so blocks whose sum is below the k-th
best score so far are skipped, and the documents of all others are scored.

All arithmetic is on integers, so scores don't depend on the order of terms or
on how documents are divided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.session import new_work_dir

TOP = 50
# Queries are answered in groups whose texts hold about so many bytes.
QUERY_BYTES = 1 << 20
BATCH_BYTES = 1 << 20
SEGMENT_DOCS = 4096
BLOCK_DOCS = 512
SKETCH_SIZE = 16

# Letters, digits and everything beyond ASCII make terms; A-Z counts in lower case.
_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that `holding` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score, before its weight: more for repeats, less in long documents."""
    damping = 50 + 50 * length * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 20 * damping)


class Lists(NamedTuple):
    """Lists one after the other: list i is values[ends[i-1]:ends[i]]."""

    ends: np.ndarray
    values: np.ndarray
    more: np.ndarray

    def places(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all values of the chosen lists, and the number of each list's."""
        starts = np.concatenate(([0], self.ends))[chosen]
        sizes = self.ends[chosen] - starts
        return common.gathered(starts, sizes), sizes


def _grouped(keys: np.ndarray, groups: int, *columns: np.ndarray) -> Lists:
    order = np.argsort(keys, kind="stable")
    return Lists(np.cumsum(np.bincount(keys, minlength=groups)), *(c[order] for c in columns))


def count_terms(docs: DataFrame, terms: list[bytes], id_column: str, text: str) -> DataFrame:
    """Per document with any term: its id, its number of terms, and how often it holds each of the given ones."""
    numbers = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, size = numbers.value.get, max(1, len(numbers.value))
        for batch in common.by_bytes(batches, "text", BATCH_BYTES):
            found = [terms_of(t) for t in common.texts_of(batch, "text")]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            known = np.fromiter(map(get, chain.from_iterable(found), repeat(-1)), np.int64, lengths.sum())
            owners = np.repeat(np.arange(len(found)), lengths)[known >= 0]
            keys, times = np.unique(owners * size + known[known >= 0], return_counts=True)
            ends = np.searchsorted(keys // size, np.arange(len(found)), "right")
            rows = pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths), common.binaries((keys % size).astype(np.int32), ends),
                common.binaries(times.astype(np.int32), ends)], names=["doc_id", "length", "terms", "times"])
            yield rows.filter(pa.array(lengths > 0))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return rows.mapInArrow(run, "doc_id long, length long, terms binary, times binary")


def holding_counts(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch, "terms"), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    # One row per term of the queries.
    rows = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(terms, np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _flat(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(rows.schema.names.index(name)).to_pylist()), np.int32)


class Segment(NamedTuple):
    """Documents with their terms' impacts, the blocks of all posting lists, and the blocks' summaries by term."""

    doc_ids: np.ndarray
    documents: Lists
    blocks_of_term: np.ndarray
    members: Lists
    summaries: Lists

    def packed(self) -> bytes:
        out = pa.BufferOutputStream()
        arrays = [a for part in self for a in (part if isinstance(part, Lists) else [part])]
        with pa.CompressedOutputStream(out, "zstd") as packed:
            for array in arrays:
                pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(array)), packed)
        return out.getvalue().to_pybytes()

    @staticmethod
    def unpacked(data: bytes) -> Segment:
        source = pa.BufferReader(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read())
        a = [pa.ipc.read_tensor(source).to_numpy().copy() for _ in range(11)]
        return Segment(a[0], Lists(*a[1:4]), a[4], Lists(*a[5:8]), Lists(*a[8:11]))


def build_segment(doc_ids: np.ndarray, documents: Lists, terms: int, block_docs: int = BLOCK_DOCS) -> Segment:
    """Divide each term's documents into blocks of similar ones, and summarise the blocks.

    Documents are alike if random projections of their impacts are.  A list's
    blocks form around documents spread over it.
    """
    sizes = np.diff(documents.ends, prepend=0)
    owner = np.repeat(np.arange(len(doc_ids)), sizes)
    directions = np.random.default_rng(7).standard_normal((SKETCH_SIZE, terms)).astype(np.float32)
    strength = documents.more.astype(np.float32)
    sketches = np.stack([np.bincount(owner, strength * d[documents.values], len(doc_ids)) for d in directions], axis=1).astype(np.float32)
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
    postings = _grouped(documents.values, terms, owner, owner)
    members, ends, blocks_of_term = [], [0], np.zeros(terms, np.int64)
    summary_of, summary_term, summary_most = [], [], []
    start = 0
    for term, end in enumerate(postings.ends.tolist()):
        holders, start = postings.values[start:end], end
        if not len(holders):
            continue
        centres = holders[::block_docs]
        nearest = np.argmax(sketches[holders] @ sketches[centres].T, axis=1) if len(centres) > 1 else np.zeros(len(holders), np.int64)
        order = np.argsort(nearest, kind="stable")
        holders, nearest = holders[order], nearest[order]
        # A group of many like documents makes several blocks.
        first = np.searchsorted(nearest, nearest)
        block = nearest * len(holders) + (np.arange(len(holders)) - first) // block_docs
        block = np.cumsum(np.diff(block, prepend=block[0]) != 0)
        count = int(block[-1]) + 1
        places, held = documents.places(holders)
        most = np.zeros(count * terms, np.int32)
        np.maximum.at(most, np.repeat(block, held) * terms + documents.values[places], documents.more[places])
        used = np.flatnonzero(most)
        summary_of.append((used // terms + len(ends) - 1).astype(np.int32))
        summary_term.append((used % terms).astype(np.int32))
        summary_most.append(most[used])
        members.append(holders.astype(np.int32))
        ends += (ends[-1] + np.searchsorted(block, np.arange(count), "right")).tolist()
        blocks_of_term[term] = count
    joined = [np.concatenate([np.zeros(0, np.int32), *x], dtype=np.int32) for x in (members, summary_of, summary_term, summary_most)]
    return Segment(doc_ids, documents, np.cumsum(blocks_of_term), Lists(np.array(ends[1:], np.int64), joined[0], joined[0][:0]),
                   _grouped(joined[2], terms, joined[1], joined[3]))


class Best(NamedTuple):
    """The highest scores so far, best first; of equal scores, smaller ids first."""

    scores: np.ndarray
    doc_ids: np.ndarray

    def with_more(self, scores: np.ndarray, doc_ids: np.ndarray, top: int) -> Best:
        scores, doc_ids = np.concatenate((self.scores, scores)), np.concatenate((self.doc_ids, doc_ids))
        order = np.lexsort((doc_ids, -scores))[:top]
        return Best(scores[order], doc_ids[order])

    def least(self, top: int) -> int:
        """What a document must score at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == top else 1


def search_segment(segment: Segment, terms: np.ndarray, weights: np.ndarray, best: Best, top: int) -> Best:
    """The best documents after those of the segment, for a query's terms and the weights of all terms."""
    places, sizes = segment.summaries.places(terms)
    bounds = np.bincount(segment.summaries.values[places], segment.summaries.more[places] * np.repeat(weights[terms], sizes).astype(np.float64),
                         len(segment.members.ends))
    own = np.zeros(len(weights), np.int64)
    own[terms] = weights[terms]
    seen = np.zeros(len(segment.doc_ids), bool)
    blocks = common.gathered(segment.blocks_of_term[terms] - np.diff(segment.blocks_of_term, prepend=0)[terms],
                             np.diff(segment.blocks_of_term, prepend=0)[terms])
    blocks = blocks[np.argsort(-bounds[blocks], kind="stable")]
    at, step = 0, 1
    while at < len(blocks) and bounds[blocks[at]] >= best.least(top):
        chosen = blocks[at:at + step]
        chosen = chosen[bounds[chosen] >= best.least(top)]
        at, step = at + step, step * 2
        held = np.zeros(len(seen), bool)
        held[segment.members.values[segment.members.places(chosen)[0]]] = True
        docs = np.flatnonzero(held & ~seen)
        seen |= held
        places, sizes = segment.documents.places(docs)
        sums = np.concatenate(([0], np.cumsum(own[segment.documents.values[places]] * segment.documents.more[places])))
        ends = np.cumsum(sizes)
        scores = sums[ends] - sums[ends - sizes]
        good = scores >= best.least(top)
        best = best.with_more(scores[good], segment.doc_ids[docs[good]], top)
    return best


def write_index(counted: DataFrame, terms: int, documents: int, all_terms: int, segment_docs: int = SEGMENT_DOCS) -> DataFrame:
    """Write the documents that count_terms has counted as files of one segment each; returns the files' addresses."""
    folder = f"{new_work_dir(counted.sparkSession, 'lexical-index')}/segments"

    def segment(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        held = np.array([len(t) // 4 for t in table["terms"].to_pylist()], np.int64)
        times = _flat(table, "times").astype(np.int64)
        worth = impacts(times, np.repeat(table["length"].to_numpy(), held), documents, all_terms).astype(np.int32)
        built = build_segment(table["doc_id"].to_numpy(), Lists(np.cumsum(held), _flat(table, "terms"), worth), terms)
        return pa.RecordBatch.from_pydict({"address": [common.write_file(folder, "segment", built.packed())]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows.append(batch.slice(at, 1024))
                size += rows[-1].num_rows
                if size >= segment_docs:
                    yield segment(rows)
                    rows, size = [], 0
        if rows:
            yield segment(rows)

    return common.saved(counted.mapInArrow(run, "address string"), "lexical-segments")


def search_index(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, top: int = TOP) -> DataFrame:
    """(query, doc_id, score): for each task's segments, the best documents of each query, given by its terms' numbers."""
    asked = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.value)
        for batch in batches:
            for address in batch.column(0).to_pylist():
                with common.open_file(address) as file:
                    segment = Segment.unpacked(file.read())
                best = [search_segment(segment, terms, weights, found, top) for terms, found in zip(asked.value, best)]
        for at in range(0, len(best), 1024):
            part = best[at:at + 1024]
            numbers = np.repeat(np.arange(at, at + len(part)), [len(b.scores) for b in part])
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate(c)) for c in (
                [b.doc_ids for b in part], [b.scores for b in part]))], names=["query", "doc_id", "score"])

    return common.spread(index).mapInArrow(run, "query long, doc_id long, score long")


def _answers(docs: DataFrame, items: list, kind: str, id_column: str, text: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    found: dict[object, set[bytes]] = {}
    for item, words in items:
        found.setdefault(item, set()).update(terms_of(words or ""))
    terms = sorted(set(chain.from_iterable(found.values())))
    number = {term: i for i, term in enumerate(terms)}
    queries = [np.array(sorted(map(number.__getitem__, words)), np.int64) for words in found.values()]
    counted = common.saved(count_terms(docs, terms, id_column, text), "counted-terms")
    totals = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.array([term_weight(totals[0], n) for n in holding_counts(counted, len(terms)).tolist()], np.int64)
    index = write_index(counted, len(terms), totals[0], totals[1])
    ids = spark.createDataFrame(list(enumerate(found)), f"query long, item_id {kind}")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    best = search_index(index, queries, weights, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row per query of the group.
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
           item_text: str = "text", top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the best `top` documents with a score above 0 for each item, equal scores by id.

    Null texts have no terms.  Items with the same id are one item with the
    terms of all; a null id is an item.  Documents with the same id are ranked
    each on its own; rows without an id are no documents.  Items without a
    matching document have no rows.  Items are taken in groups of about
    query_bytes of text, each with a pass over the documents, so any number of
    items can be asked.
    """
    groups = common.blocks(items, item_text, query_bytes)
    group = F.pmod(F.xxhash64(item_id), F.lit(groups))
    kind = items.schema[item_id].dataType.simpleString()
    answers = None
    for number in range(groups):
        asked = [tuple(r) for r in items.where(group == number).select(item_id, item_text).collect()]
        found = _answers(docs, asked, kind, id_column, text, top)
        answers = found if answers is None else answers.unionByName(found)
    return answers


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best matching documents of every benchmark item."""
    return search(common.table(spark, data_dir, "documents"), common.table(spark, data_dir, "benchmark"))
