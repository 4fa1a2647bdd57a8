"""Chunked per-key scans equal a plain single-window computation."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringlake.operators import ordered


@pytest.fixture(scope="module")
def rows():
    """Made-up keyed rows with a hot key, null values and odd zone spellings."""
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        t = rnd.randrange(0, 200)
        v = None if rnd.random() < 0.2 else rnd.randrange(-5, 50)
        z = None if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", " a"])
        out.append((key, t, i, v, z))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, i long, v int, z string")


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "i", "v", "z"]).sort_values(["k", "t", "i"])
    pdf["run"] = pdf.groupby("k")["v"].transform(lambda s: s.fillna(0).cumsum()).astype("int64")
    pdf["pos"] = pdf.groupby("k").cumcount()
    pdf["carry"] = pdf.groupby("k")["z"].transform(lambda s: s.ffill())
    return pdf


def test_running_sum_position_and_carry(df, rows):
    chunk = F.floor(F.col("t") / 7)
    got = ordered.running_sum(df, ["k"], ["t", "i"], F.col("v"), "run", chunk)
    got = ordered.position(got, ["k"], ["t", "i"], "pos", chunk)
    got = ordered.carry_forward(got, ["k"], ["t", "i"], "z", "carry", chunk)
    g = {r.i: (r.run, r.pos, r.carry) for r in got.collect()}
    exp = _expected(rows)
    assert len(g) == len(rows)
    for r in exp.itertuples():
        assert g[r.i] == (r.run, r.pos, None if pd.isna(r.carry) else r.carry)


def test_previous_skips_nothing_and_crosses_chunks(df, rows):
    d = df.where(F.col("v").isNotNull())
    got = {r.i: r.prev for r in ordered.previous(d, ["k"], ["t", "i"], "v", "prev", F.floor(F.col("t") / 5)).collect()}
    pdf = pd.DataFrame([r for r in rows if r[3] is not None], columns=["k", "t", "i", "v", "z"]).sort_values(
        ["k", "t", "i"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    for r in pdf.itertuples():
        assert got[r.i] == (None if pd.isna(r.prev) else int(r.prev))


def test_one_chunk_per_row_and_one_chunk_for_all(df, rows):
    exp = _expected(rows).set_index("i")["run"].to_dict()
    for chunk in (F.col("t"), F.lit(0)):
        got = {r.i: r.run for r in ordered.running_sum(df, ["k"], ["t", "i"], F.col("v"), "run", chunk).collect()}
        assert got == exp


def test_hot_key_is_spread_over_many_tasks(spark):
    # Made-up rows: one key holds 90% of the rows, spread over 100 time slices.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, i, 1, None) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v int, z string")
    out = ordered.running_sum(df, ["k"], ["t", "i"], F.col("v"), "run", F.floor(F.col("t") / 200))
    # Without coalescing, so the layout of the (key, slice) shuffle is visible at this size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = out.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts >= 3
    assert out.where("k = 'hot'").agg(F.max("run")).first()[0] == 18000


def test_gap_segments_match_a_plain_scan(spark):
    import datetime as dt
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    rows = set()
    while len(rows) < 2500:
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(15)}"
        rows.add((key, base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))))
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "k string, t timestamp")
    gap = 300 * 1_000_000
    want, start, prev = {}, {}, {}
    for k, t in rows:
        if k not in prev or (t - prev[k]).total_seconds() * 1_000_000 > gap:
            start[k] = t
        prev[k] = t
        want[(k, t)] = start[k]
    for width in (1, 120, 7200):
        got = {(r.k, r.t): r.s for r in ordered.gap_segments(
            df, ["k"], "t", gap, "s", F.floor(F.unix_seconds("t") / width)).collect()}
        assert got == want
