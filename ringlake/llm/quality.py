"""Quality classifier: hashed word n-grams, logistic regression learned by follow-the-regularised-leader."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common

BATCH_BYTES = 2 << 20
HASH_BITS = 20
SAMPLE_ROWS = 16384
SAMPLE_BYTES = 64 << 20
EPOCHS = 2
# Per byte: 0 white space, 1 letters, digits and all beyond ASCII, 2 other characters.
_KIND = np.array([1 if b > 127 or chr(b).isalnum() else 2 if b > 32 else 0 for b in range(256)], np.int8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words end.

    A word is a run of letters and digits, or a run of other visible
    characters; ASCII counts in lower case.
    """
    data = np.frombuffer(b"".join(t.encode().lower() + b" " for t in texts), np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero((kind > 0) & (kind != np.concatenate(([0], kind[:-1]))))
    ends = np.flatnonzero((kind > 0) & (kind != np.concatenate((kind[1:], [0])))) + 1
    hashes, lengths, active = np.zeros(len(starts), np.uint64), ends - starts, np.arange(len(starts))
    for at in range(32):
        active = active[lengths[active] > at]
        hashes[active] = (hashes[active] + data[starts[active] + at] + np.uint64(1)) * _ODD
        hashes[active] ^= hashes[active] >> np.uint64(29)
    for i in np.flatnonzero(lengths > 32).tolist():
        hashes[i] ^= np.uint64(zlib.crc32(data[starts[i]:ends[i]]))
    sizes = np.fromiter((len(t.encode()) + 1 for t in texts), np.int64, len(texts))
    return hashes, np.searchsorted(starts, np.cumsum(sizes))


def features(texts: list[str], bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and word pairs, and where each text's features end."""
    hashes, ends = word_hashes(texts)
    counts = np.diff(ends, prepend=0)
    text_of = np.repeat(np.arange(len(texts)), counts)
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:]) * _ODD
    inside = text_of[:-1] == text_of[1:]
    found = np.concatenate((hashes * _ODD, pairs[inside])) >> np.uint64(64 - bits)
    order = np.argsort(np.concatenate((text_of, text_of[:-1][inside])), kind="stable")
    return found[order].astype(np.int64), np.cumsum(counts + np.maximum(counts - 1, 0))


def counted(texts: list[str], bits: int = HASH_BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text, and how often it has them."""
    found, ends = features(texts, bits)
    rows = (np.unique(x, return_counts=True) for x in np.split(found, ends[:-1]))
    return [(at.astype(np.int32), counts.astype(np.int32)) for at, counts in rows]


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = HASH_BITS, epochs: int = EPOCHS, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of the features; the last one is the intercept.  Each text's features have length 1."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for (at, counts), label in zip(rows, labels):
            at, x = np.append(at, 1 << bits), np.append(np.sqrt(counts / max(counts.sum(), 1)), 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES, bits: int = HASH_BITS) -> np.ndarray:
    """Learn from labelled documents chosen by a hash of their id; one task sees only these.

    They are about sample_rows, or fewer if texts are so long that these would
    hold more than sample_bytes.

    Rows without a label or id are left out.  Without any labelled rows all
    weights are zero, so that every text scores one half.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, label)
    known = usable.count()
    length = docs.agg(F.avg(F.octet_length(text))).first()[0] or 0
    share = min(1.0, sample_rows / max(known, 1), sample_bytes / max(known * length, 1))
    # The hash as a number from 0 to 1, fine enough for any number of documents.
    chosen = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(1)), 1) / F.lit(2.0**63) <= share
    sample = docs.select(id_column, text).where(chosen).join(usable.where(chosen), id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            rows += counted(common.texts_of(batch, text), bits)
            marks += batch.column(batch.schema.get_field_index(label)).to_pylist()
        weights = learn(rows, np.array(marks, float), bits) if rows else np.zeros((1 << bits) + 1, np.float32)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64(id_column), text)
    learned = ordered.mapInArrow(run, "weights binary").first()
    return np.zeros((1 << bits) + 1, np.float32) if learned is None else np.frombuffer(learned[0], np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """docs with score, from 0 to 1: how likely the text's label is 1.

    A null or empty text gets the score of the intercept alone.  Columns pass
    through, but for one named score, which is replaced.
    """
    schema = common.with_fields(docs.schema, "score double")
    model = docs.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            scores = scores_of(common.texts_of(batch, text), model.value, bits)
            yield common.with_columns(batch, schema.names, {"score": pa.array(scores, pa.float64())})

    return docs.mapInArrow(run, schema)


def scores_of(texts: list[str], weights: np.ndarray, bits: int = HASH_BITS) -> np.ndarray:
    found, ends = features(texts, bits)
    counts = np.diff(ends, prepend=0)
    keys = np.sort((np.repeat(np.arange(len(texts)), counts) << bits) | found)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    owner = keys[first] >> bits
    values = weights[keys[first] & ((1 << bits) - 1)] * np.sqrt(times / counts[owner])
    sums = np.bincount(owner, values, len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model learned from two thirds of the labelled ids."""
    docs = common.table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, common.table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
