"""Per-key ordered scans that stay parallel when one key is very hot.

A running total over `Window.partitionBy(key)` puts every row of a key into one
task; when one player holds a third of the log, that task is the whole job.
These operators cut each key's ordered rows into *chunks* -- slices of a column
that never decreases along the order, usually a time bucket -- and work in two
levels:

1. a window over (key, chunk) computes the within-chunk result, in parallel
   across the chunks of a hot key;
2. one row per (key, chunk) carries what earlier chunks contribute; a window
   over those rows is small (a key has at most one row per chunk);
3. a join on (key, chunk) adds the carried part back.

The results are exact: they equal a single window over the key.  `order`
must be a total order within a key (add a unique tie-breaker such as the log
offset); with ties, two scans over the same rows could order them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(o) for o in order])


# Chunk of rows whose slicing column is null; nulls sort first, and so does this.
NULL_CHUNK = -(2 ** 63)


def _with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    """Add the chunk column, never null.

    A non-null chunk keeps the optimizer from inferring a null filter for the
    join on (key, chunk) in only one of the two branches that read the same
    rows, so both branches share one shuffle of the input.
    """
    return df.withColumn(CHUNK, F.coalesce(chunk.cast("long"), F.lit(NULL_CHUNK)))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                out: str, chunk: Column) -> DataFrame:
    """Add `out` = sum of `value` over the key's rows up to and including this one.

    Null values add nothing; the sum of no values is 0.
    """
    d = _with_chunk(df, chunk).withColumn("_v", F.coalesce(value, F.lit(0)))
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum("_v").over(w_in))
    chunks = d.groupBy(*keys, CHUNK).agg(F.max_by("_in", _order_struct(order)).alias("_total"))
    w_ck = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, CHUNK, F.coalesce(F.sum("_total").over(w_ck), F.lit(0)).alias("_before"))
    return (
        d.join(chunks, [*keys, CHUNK])
        .withColumn(out, F.col("_in") + F.col("_before"))
        .drop("_v", "_in", "_before", CHUNK)
    )


def position(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, chunk: Column) -> DataFrame:
    """Add `out` = 0-based position of the row among its key's rows in `order`."""
    r = running_sum(df, keys, order, F.lit(1).cast("long"), "_pos", chunk)
    return r.withColumn(out, F.col("_pos") - 1).drop("_pos")


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str, chunk: Column) -> DataFrame:
    """Add `out` = `value` when non-null, else the key's latest earlier non-null `value`."""
    d = _with_chunk(df, chunk)
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    # The carried value at a chunk's last row is the chunk's last non-null value.
    # Taking it from the window output lets both branches share one shuffle.
    chunks = d.groupBy(*keys, CHUNK).agg(F.max_by("_in", _order_struct(order)).alias("_chunk_last"))
    w_ck = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, CHUNK, F.last("_chunk_last", ignorenulls=True).over(w_ck).alias("_carried"))
    return (
        d.join(chunks, [*keys, CHUNK])
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carried")))
        .drop("_in", "_carried", CHUNK)
    )


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
             out: str, chunk: Column) -> DataFrame:
    """Add `out` = `value` of the key's previous row in `order` (null for the first).

    `value` must be non-null on every row; filter first to skip null rows.
    """
    d = _with_chunk(df, chunk)
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_in", F.lag(value).over(w_in))
    # Reading the chunk's last value together with the window column keeps the
    # window in this branch, so both branches share one shuffle of the rows.
    chunks = d.groupBy(*keys, CHUNK).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col("_in").alias("p")), _order_struct(order))["v"]
        .alias("_chunk_last"))
    w_ck = Window.partitionBy(*keys).orderBy(CHUNK)
    chunks = chunks.select(*keys, CHUNK, F.lag("_chunk_last").over(w_ck).alias("_carried"))
    return (
        d.join(chunks, [*keys, CHUNK])
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carried")))
        .drop("_in", "_carried", CHUNK)
    )


def gap_segments(df: DataFrame, keys: Sequence[str], time: str, gap_micros: int, out: str,
                 chunk: Column) -> DataFrame:
    """Add `out` = start time of the row's segment: a key's rows in `time` order,
    split wherever the gap from the previous row exceeds `gap_micros`.

    `time` must be non-null and strictly increasing within a key (combine rows
    with equal times first).  One two-level scan: inside a chunk, rows after
    the first see their own gaps; the chunk's first row is judged against the
    previous chunk's last time, and earlier chunks supply the segment start of
    rows before the chunk's first break.
    """
    d = _with_chunk(df, chunk)
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(time)
    t_us = F.unix_micros(time)
    prev_us = F.lag(t_us).over(w_in)
    d = d.withColumn("_break", F.when(prev_us.isNotNull() & (t_us - prev_us > F.lit(gap_micros)), F.col(time)))
    d = d.withColumn("_in", F.last("_break", ignorenulls=True).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = d.groupBy(*keys, CHUNK).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.max_by("_in", F.col(time)).alias("_inner"))
    w_ck = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_last = F.lag("_last").over(w_ck)
    chunks = chunks.withColumn("_first_starts", prev_last.isNull() | (
        F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(gap_micros)))
    chunks = chunks.withColumn("_chunk_start", F.coalesce(
        F.col("_inner"), F.when(F.col("_first_starts"), F.col("_first"))))
    chunks = chunks.select(*keys, CHUNK, "_first", "_first_starts", F.last("_chunk_start", ignorenulls=True).over(
        w_ck.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    return (
        d.join(chunks, [*keys, CHUNK])
        .withColumn(out, F.coalesce(F.col("_in"), F.when(F.col("_first_starts"), F.col("_first")),
                                    F.col("_carried")))
        .drop("_break", "_in", "_first", "_first_starts", "_carried", CHUNK)
    )
