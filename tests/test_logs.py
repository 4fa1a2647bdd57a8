"""Operators over the keyed log: layout laws, replay, duplicates, hot keys."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from pyspark.sql import functions as F
from ringlake.operators import logs as L
from ringlake.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("n", [3, 64])
def test_partition_by_key_laws(spark, data, n):
    log = spark.read.parquet(f"{data}/event_log.parquet")
    rows = L.partition_by_key(log, n).select("key", "log_time", "partition", "offset", "new_partition",
                                             "new_offset").collect()
    assert len(rows) == log.count()
    by_key = defaultdict(set)
    by_part = defaultdict(list)
    for r in rows:
        assert 0 <= r.new_partition < n
        if r.key is not None:
            by_key[bytes(r.key)].add(r.new_partition)
        by_part[r.new_partition].append(r)
    assert all(len(s) == 1 for s in by_key.values())
    for part in by_part.values():
        part.sort(key=lambda r: (r.log_time, r.partition, r.offset))
        assert [r.new_offset for r in part] == list(range(len(part)))


def test_replay_starts_at_exact_median(spark, data):
    log = spark.read.parquet(f"{data}/event_log.parquet")
    offsets = defaultdict(list)
    for r in log.select("partition", "offset").collect():
        offsets[r.partition].append(r.offset)
    medians = {}
    for p, os_ in offsets.items():
        os_.sort()
        m = len(os_)
        medians[p] = (os_[(m - 1) // 2] + os_[m // 2]) / 2
    got = {r.partition: r.start_offset for r in L.median_offsets(log).collect()}
    assert got == medians
    want = Counter()
    for r in log.collect():
        ev = brute.parse_value(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if ev is not None and r.offset >= medians[r.partition]:
            want[(r.partition, r.offset) + ev] += 1
    assert Counter(tuple(r) for r in batch.replay_log_backfill(spark, data).collect()) == want
    explicit = Counter(tuple(r) for r in L.replayed_events(log, {0: 10**9}).collect())
    whole = Counter()
    for r in log.where("partition != 0").collect():
        ev = brute.parse_value(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if ev is not None:
            whole[(r.partition, r.offset) + ev] += 1
    assert explicit == whole


def test_dedupe_law_and_audit(spark, data):
    log = spark.read.parquet(f"{data}/event_log.parquet")
    groups = defaultdict(list)
    for r in log.collect():
        groups[(None if r.key is None else bytes(r.key), bytes(r.value) if r.value is not None else None)].append(r)
    audit = {(r.first_partition, r.first_offset): (r.copies, r.span_ms)
             for r in batch.duplicate_record_audit(spark, data).collect()}
    want = {}
    for rs in groups.values():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r.partition, r.offset))
            ts = [r.log_time for r in rs]
            want[(first.partition, first.offset)] = (len(rs), (max(ts) - min(ts)) // dt.timedelta(milliseconds=1))
    assert audit == want
    deduped = batch.dedupe_retried_records(spark, data)
    assert deduped.count() == log.count() - sum(len(rs) - 1 for rs in groups.values())
    firsts = {(r.partition, r.offset) for r in deduped.collect()}
    assert firsts == {min(((r.partition, r.offset) for r in rs)) for rs in groups.values()}


def test_frequent_players_bounds(spark, data):
    parsed = L.parse_log_records(spark.read.parquet(f"{data}/event_log.parquet"))
    exact = Counter(r.playerId for r in parsed.select("playerId").collect())
    n = sum(exact.values())
    got = {r.playerId: r.records_estimate for r in L.approx_frequent_players(parsed, 0.01).collect()}
    assert got.keys() >= {p for p, c in exact.items() if c >= 0.01 * n}
    for p, est in got.items():
        assert exact[p] >= 0.005 * n
        assert abs(est - exact[p]) <= 0.005 * n


def test_frequent_players_on_skewed_partitions(spark):
    # Made-up players: one hot, one warm, many cold.
    rows = [("hot",)] * 3000 + [(f"p{i}",) for i in range(4000)] + [("warm",)] * 200
    df = spark.createDataFrame(rows, "playerId string").repartition(5)
    got = {r.playerId: r.records_estimate for r in L.approx_frequent_players(df, 0.01).collect()}
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= 0.005 * len(rows)
    assert set(got) == {"hot", "warm"}


def test_hot_players_threshold(spark, data):
    log = spark.read.parquet(f"{data}/event_log.parquet")
    keys = Counter(None if r.key is None else bytes(r.key) for r in log.select("key").collect())
    total = sum(keys.values())
    want = {k.decode(): (c, c / total) for k, c in keys.items() if k is not None and c >= 0.05 * total}
    got = {r.player: (r.records, r.share) for r in L.hot_players(log, 0.05).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12


def test_offset_gaps(spark):
    # Made-up offsets with gaps, for the test.
    offsets = {0: [0, 1, 2, 5, 6, 10], 1: [3, 4], 2: [7, 9]}
    rows = [(None, b"x", p, o, None) for p, os_ in offsets.items() for o in os_]
    log = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, log_time timestamp")
    got = {tuple(r) for r in L.offset_gaps(log, slice_offsets=4).collect()}
    assert got == {(0, 3, 4, 2), (0, 7, 9, 3), (2, 8, 8, 1)}


def test_lay_out_by_key_places_each_partition_in_order(spark, sf001):
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    laid = L.lay_out_by_key(L.partition_by_key(log, 3), 3).select(
        F.spark_partition_id().alias("task"), "new_partition", "new_offset")
    rows = laid.collect()
    tasks = defaultdict(set)
    seq = defaultdict(list)
    for r in rows:
        tasks[r.new_partition].add(r.task)
        seq[r.task].append((r.new_partition, r.new_offset))
    assert all(len(t) == 1 for t in tasks.values())
    assert all(s == sorted(s) for s in seq.values())
