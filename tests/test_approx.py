"""Approximate and sampling queries within their stated error, plus round trips."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ringlake.contract import EVENT_FIELDS
from ringlake.functions.codec import parse_records
from ringlake.operators import players as P
from ringlake.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_approx_daily_active_players_within_bounds(spark, data):
    exact = {r.day: (r.players, r.events) for r in batch.daily_active_players(spark, data).collect()}
    got = {r.day: (r.players_estimate, r.events) for r in batch.approx_daily_active_players(spark, data).collect()}
    assert got.keys() == exact.keys()
    for day, (players, events) in exact.items():
        est, ev = got[day]
        assert ev == events
        assert abs(est - players) <= (1 if players < 100 else 0.05 * players)


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_latency_quantiles_within_rank_error(spark, data):
    lat = defaultdict(list)
    for r in spark.read.parquet(f"{data}/deliveries.parquet").where("finished_ms is not null").collect():
        lat[r.round_id].append(r.finished_ms - r.started_ms)
    for r in batch.approx_delivery_latency_quantiles(spark, data).collect():
        assert r.answered == len(lat[r.round_id])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(lat[r.round_id], v, q)


def test_score_quantiles_within_rank_error(spark, data):
    scores = defaultdict(list)
    for r in spark.read.parquet(f"{data}/game_events.parquet").where("currentScore is not null").collect():
        scores[r.character].append(r.currentScore)
    got = batch.approx_score_quantiles_by_character(spark, data).collect()
    assert {r.character for r in got} == set(scores)
    for r in got:
        assert r.scored == len(scores[r.character])
        assert _rank_ok(scores[r.character], r.p50, 0.5) and _rank_ok(scores[r.character], r.p90, 0.9)


def test_sample_is_reproducible_bounded_and_a_sub_multiset(spark, data):
    a = batch.sample_events_per_day(spark, data)
    rows_a = Counter(tuple(r) for r in a.collect())
    rows_b = Counter(tuple(r) for r in batch.sample_events_per_day(spark, data).collect())
    assert rows_a == rows_b
    valid = P.valid_times(spark.read.parquet(f"{data}/game_events.parquet"))
    per_day = Counter(r.day for r in valid.select(batch.times.utc_day("event_time").alias("day")).collect())
    pool = Counter(tuple(r) for r in valid.select(*EVENT_FIELDS).collect())
    assert not (Counter(k[1:] for k in rows_a.elements()) - pool)
    sampled = Counter(k[0] for k in rows_a.elements())
    for day, n in per_day.items():
        assert abs(sampled[day] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    other = Counter(tuple(r) for r in batch.sample_events_per_day(spark, data, seed=7).collect())
    assert other != rows_a or sum(rows_a.values()) == 0


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    whole = Counter(tuple(r) for r in batch.sample_events_per_day(spark, sf001).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert Counter(tuple(r) for r in batch.sample_events_per_day(spark, sf001).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_small_days_count_players_exactly(spark):
    """Made-up days with 99 players each."""
    df = spark.range(99 * 28).selectExpr("concat('player-', id) as playerId",
                                         "concat('2026-02-', lpad(1 + id % 28, 2, '0'), 'T00:00:00Z') as timestamp")
    assert all(abs(r.players_estimate - 99) <= 1 for r in P.approx_daily_active_players(df).collect())


def test_encode_round_trip(spark, data):
    events = spark.read.parquet(f"{data}/game_events.parquet")
    encoded = batch.encode_events_json(spark, data)
    log = encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
    back = Counter(tuple(r) for r in parse_records(log, keep=[]).collect())
    want = Counter(tuple(r) for r in events.where("playerId is not null and eventType is not null").collect())
    assert back == want
    assert encoded.count() == events.count()


def test_compaction_keeps_rows_in_few_files(spark, data):
    got = batch.compact_event_table(spark, data, n_files=3)
    files = {f for f in got.inputFiles()}
    assert 1 <= len(files) <= 3
    want = Counter(tuple(r) for r in spark.read.parquet(f"{data}/game_events.parquet").collect())
    assert Counter(tuple(r) for r in got.collect()) == want
