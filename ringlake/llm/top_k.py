"""Exact top-k search by inner product over an impact-ordered index.

Vectors are indexed in blocks.  In a block, each dimension's values are
quantised into levels, and a posting segment lists the vectors of one level.
A query works through segments from the largest possible contribution down,
adding it to the scores of the segment's vectors.  It stops once what is left
cannot lift more than a few other vectors to its k-th score; those that it can are
scored exactly.  The result is always exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.llm import common

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
LEVELS = 16
SEGMENTS_A_ROUND = 64
# Exact scoring of so many vectors costs less than further segments.
FEW = 256


class ImpactIndex:
    """The posting segments of a block of integer vectors (rows)."""

    def __init__(self, vectors: np.ndarray, levels: int = LEVELS):
        self.vectors, self.levels = vectors, levels
        self.low = vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - self.low) // levels + 1
        level = (vectors - self.low) // self.step
        self.order = np.argsort(level, axis=0, kind="stable").T.astype(np.int32)
        self.starts = np.stack([np.searchsorted(np.sort(level[:, d]), np.arange(levels + 1)) for d in range(vectors.shape[1])])

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k best, ties included, and their exact scores."""
        count, dims = self.vectors.shape
        size = np.abs(query) * self.step
        # A level's least contribution; levels run downwards where the query is negative.
        least = size[:, None] * np.arange(self.levels)
        order = np.argsort(-least[:, 1:], axis=None, kind="stable")
        dimension, rank = order // (self.levels - 1), order % (self.levels - 1) + 1
        level = np.where(query[dimension] >= 0, rank, self.levels - 1 - rank)
        scores, possible = np.zeros(count, np.int64), np.arange(count)
        slack, next_rank = int((np.abs(query) * (self.step - 1)).sum()), np.full(dims, self.levels - 1)
        for at in range(0, len(order), SEGMENTS_A_ROUND):
            for d, r, l in zip(*(x[at:at + SEGMENTS_A_ROUND].tolist() for x in (dimension, rank, level))):
                scores[self.order[d, self.starts[d, l]:self.starts[d, l + 1]]] += least[d, r]
                next_rank[d] = r - 1
            if count <= k:
                break
            left = slack + int(least[np.arange(dims), next_rank].sum())
            bar = np.partition(scores, count - k)[count - k]
            possible = np.flatnonzero(scores + left >= bar)
            if len(possible) <= max(FEW, 4 * k):
                break
        return possible, self.vectors[possible] @ query


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return rows


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, block_vectors: int = BLOCK_VECTORS,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products, ties to the smaller vec_id.

    Both inputs are (vec_id long, vector array<long>).  A query's own vec_id is
    no candidate.  Of vectors of different length, the shorter one counts as
    ending in zeros.  Every block of queries meets every block of vectors in a
    task of its own, which passes on k rows per query.  Values must keep inner
    products within 64 bits.
    """
    parts = max(1, -(-vectors.count() // block_vectors))
    query_parts = max(1, -(-queries.count() // block_queries))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
                .select("vec_id", "vector", F.struct("q", "v").alias("pair")))

    asked, stored = dealt(queries, "q", query_parts, "v", parts), dealt(vectors, "v", parts, "q", query_parts)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            width = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (left, right))
            ids, index = right.column("vec_id").to_numpy(), ImpactIndex(_matrix(right.column("vector"), max(width, 1)))
            for query_id, query in zip(left.column("vec_id").to_pylist(), _matrix(left.column("vector"), max(width, 1))):
                # One more than k, as the query may find itself.
                rows, scores = index.search(query, k + int((ids == query_id).sum()))
                others = ids[rows] != query_id
                rows, scores = rows[others], scores[others]
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    near = asked.groupBy("pair").cogroup(stored.groupBy("pair")).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors with a null or non-finite component are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nearest other embeddings of every hundredth embedding."""
    vectors = integer_vectors(common.table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k)
