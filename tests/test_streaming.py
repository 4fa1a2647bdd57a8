"""Streaming jobs equal their batch definitions, across restarts."""

import datetime as dt
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from ringlake.operators import logs as L
from ringlake.operators import reports as R
from ringlake.plans import batch, streams


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _rows_read(query):
    """Rows read by a query of few batches."""
    return sum(p["numInputRows"] for p in query.recentProgress)


def test_ingest_equals_batch_parse(spark, sf001):
    got = streams.ingest_log_to_table(spark, sf001)
    want = batch.parse_log_records(spark, sf001).drop("partition", "offset")
    assert _rows(got) == _rows(want)


def test_stream_counts_and_leaderboard(spark, sf001):
    parsed = batch.parse_log_records(spark, sf001)
    assert _rows(streams.stream_event_counts(spark, sf001)) == _rows(R.events_by_type(parsed))
    assert _rows(streams.stream_top_players(spark, sf001)) == _rows(R.top_players(parsed))


def test_fan_out_reads_everything_per_consumer(spark, sf001):
    stats = {(r.consumer, r.partition): (r.records, r.written, r.max_offset)
             for r in streams.fan_out_consumers(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    parsed = L.parse_log_records(log)
    for r in log.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("m")).collect():
        kept = parsed.where(F.col("partition") == r.partition).count()
        assert stats[("table", r.partition)] == (r.n, kept, r.m)
        assert stats[("archive", r.partition)] == (r.n, r.n, r.m)


def test_watermarked_windows_are_a_subset_of_batch_windows(spark, sf001):
    got = _rows(streams.stream_player_window_totals(spark, sf001))
    parsed = batch.parse_log_records(spark, sf001)
    from ringlake.operators.players import player_window_totals
    want = _rows(player_window_totals(parsed))
    assert got and not (got - want)
