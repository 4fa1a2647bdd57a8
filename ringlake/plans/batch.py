"""Batch jobs over a folder of Parquet tables.

Every job takes (spark, data_dir) and returns a DataFrame; `data_dir` holds
game_events, event_log, ingress_posts, archive_lines and deliveries as
`<name>.parquet`.  Jobs that must write (a new log, a compacted table, a
backfill) write under a fresh folder below the cluster's shared
spark.checkpoint.dir and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.contract import EVENT_FIELDS, LOG_PARTITIONS
from ringlake.functions import json_rules as J
from ringlake.functions import times
from ringlake.functions.js_json import archive_line_udf
from ringlake.functions.codec import encode_event
from ringlake.operators import archive as A
from ringlake.operators import deliveries as D
from ringlake.operators import logs as L
from ringlake.operators import players as P
from ringlake.operators import reports as R
from ringlake.operators.clean import build_clean_table, read_clean_table
from ringlake.operators.clustered import cluster_table, lookup_files
from ringlake.operators.erasure import HOLDERS, erase_players as erase
from ringlake.operators.report_history import extend_history
from ringlake.operators.totals import merge_days
from ringlake.operators.validate import validate_events
from ringlake.session import new_work_dir, use_ingress_json_rules
from ringlake.sources.tables import compact_table, read_table, table_path


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _parsed(spark: SparkSession, data_dir: str, with_log_time: bool = False) -> DataFrame:
    return L.parse_log_records(_log(spark, data_dir), with_log_time)


# ---- reports over the event table -------------------------------------------------------------

def total_events(spark, data_dir):
    """Number of rows of the event table."""
    return R.total_events(_events(spark, data_dir))


def events_by_type(spark, data_dir):
    """Events per event type, largest first."""
    return R.events_by_type(_events(spark, data_dir))


def score_by_player(spark, data_dir):
    """Summed currentScore per player (a sum of running totals)."""
    return R.score_by_player(_events(spark, data_dir))


def top_players(spark, data_dir):
    """The ten players with the largest summed currentScore."""
    return R.top_players(_events(spark, data_dir))


def events_per_zone(spark, data_dir):
    """Events per zone, largest first; a missing zone is its own group."""
    return R.events_per_zone(_events(spark, data_dir))


def rings_by_character(spark, data_dir):
    """Rings per character, largest first; a missing character is its own group."""
    return R.rings_by_character(_events(spark, data_dir))


def daily_telemetry_report(spark, data_dir):
    """Print the daily report (total, by type, top players, per zone, per character) and return it, from one scan."""
    report = R.telemetry_report(_events(spark, data_dir))
    R.print_report(report)
    return report


def zone_event_type_rollup(spark, data_dir):
    """Counts by zone and event type with zone subtotals and a grand total."""
    return R.zone_event_type_rollup(_events(spark, data_dir))


def top_players_by_best_score(spark, data_dir):
    """Leaderboard by each player's highest reported score."""
    return R.top_players_by_best_score(_events(spark, data_dir))


def zone_spelling_variants(spark, data_dir):
    """Zone spellings that differ only in case or white space from another zone."""
    return R.spelling_variants(_events(spark, data_dir), "zone")


def event_type_variants(spark, data_dir):
    """Event types that differ only in case or white space from another event type."""
    return R.spelling_variants(_events(spark, data_dir), "eventType")


def encode_events_json(spark, data_dir):
    """Each event row as compact one-line JSON without null fields."""
    return encode_event(_events(spark, data_dir))


def compact_event_table(spark, data_dir, n_files: int = 4):
    """Rewrite the event table into at most n files in a new folder; rows unchanged."""
    out = new_work_dir(spark, "compacted") + "/game_events"
    return compact_table(spark, table_path(data_dir, "game_events"), out, n_files).select(*EVENT_FIELDS)


def cluster_event_table(spark, data_dir, n_files: int = 16):
    """Rewrite the event table, with the UTC day of each event, so that a lookup of one player or one day reads few files.

    Returns, per player and per day, its rows and the number of files that a lookup must read.
    """
    events = P.with_event_time(_events(spark, data_dir)).select(*EVENT_FIELDS, times.utc_day("event_time").alias("day"))
    out = new_work_dir(spark, "clustered") + "/game_events"
    return lookup_files(cluster_table(events, out, "playerId", "day", n_files), {"player": "playerId", "day": "day"})


# ---- player analytics over the event table ---------------------------------------------------

def player_window_totals(spark, data_dir):
    """Events and rings per player and one-day event-time window."""
    return P.player_window_totals(_events(spark, data_dir))


def player_sessions(spark, data_dir):
    """Sessions split by more than 30 minutes without events."""
    return P.player_sessions(_events(spark, data_dir))


def peak_concurrent_players(spark, data_dir):
    """Per day: the most players online at one moment, and when."""
    return P.peak_concurrent(P.player_sessions(_events(spark, data_dir)))


def build_clean_event_table(spark, data_dir):
    """The event table without copies and invalid rows, with real times and one spelling per zone and event type.

    The table is built twice, as a scheduler would; the second run replaces the first.
    """
    store = new_work_dir(spark, "clean-events")
    for _ in range(2):
        build_clean_table(_events(spark, data_dir), store)
    return read_clean_table(spark, store)


def session_length_distribution(spark, data_dir):
    """Per day: number of sessions and quantiles of their length and size."""
    return P.session_length_distribution(P.player_sessions(_events(spark, data_dir)))


def player_summary(spark, data_dir):
    """One profile row per player."""
    return P.player_summary(_events(spark, data_dir))


def character_conflicts(spark, data_dir):
    """Players reported with more than one character."""
    return P.character_conflicts(_events(spark, data_dir))


def daily_event_counts(spark, data_dir):
    """Events per UTC day and event type."""
    return P.daily_event_counts(_events(spark, data_dir))


def daily_active_players(spark, data_dir):
    """Distinct active players per UTC day."""
    return P.daily_active_players(_events(spark, data_dir))


def approx_daily_active_players(spark, data_dir):
    """Estimated distinct players per UTC day (HyperLogLog++, 1% relative error)."""
    return P.approx_daily_active_players(_events(spark, data_dir))


def retention_cohorts(spark, data_dir):
    """Day-N retention per cohort of first-seen day."""
    return P.retention_cohorts(_events(spark, data_dir))


def approx_score_quantiles_by_character(spark, data_dir):
    """Estimated median and 90th percentile of reported score per character."""
    d = _events(spark, data_dir).where(F.col("currentScore").isNotNull())
    g = d.groupBy("character").agg(F.count(F.lit(1)).alias("scored"),
                                   F.percentile_approx("currentScore", [0.5, 0.9], 10000).alias("q"))
    return g.select("character", "scored", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))


def sample_events_per_day(spark, data_dir, rate: float = 0.01, seed: int = 42):
    """A reproducible Bernoulli sample of events with their UTC day.

    A row is kept when a hash of the seed and the row's place in its file is
    low, so the sample does not depend on how files are split among tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    d = P.valid_times(_events(spark, data_dir).withColumn("_draw", F.pmod(place, F.lit(1_000_000))))
    return d.where(F.col("_draw") < F.lit(rate * 1_000_000)).select(times.utc_day("event_time").alias("day"), *EVENT_FIELDS)


# ---- the keyed log ----------------------------------------------------------------------------

def parse_log_records(spark, data_dir):
    """Typed events of the log with their partition and offset."""
    return _parsed(spark, data_dir)


def quarantine_bad_log_records(spark, data_dir):
    """Log records the ingest drops, with the reason, written to their own table."""
    use_ingress_json_rules(spark)
    out = new_work_dir(spark, "log-quarantine") + "/quarantine"
    L.quarantine_bad_records(_log(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_record_audit(spark, data_dir):
    """Groups of byte-identical log records appended more than once."""
    return L.duplicate_record_audit(_log(spark, data_dir))


def dedupe_retried_records(spark, data_dir):
    """The log without retried copies, keeping each record's first copy."""
    return L.dedupe_retried_records(_log(spark, data_dir))


def log_partition_stats(spark, data_dir):
    """Per log partition: records, offsets, distinct keys, null keys, time range."""
    return L.log_partition_stats(_log(spark, data_dir))


def log_offset_gaps(spark, data_dir):
    """Ranges of missing offsets in each log partition."""
    return L.offset_gaps(_log(spark, data_dir))


def log_arrival_rate(spark, data_dir):
    """Records and bytes appended to the log per second."""
    return L.log_arrival_rate(_log(spark, data_dir))


def hot_players(spark, data_dir, threshold: float = 0.01):
    """Keys holding at least 1% of all log records."""
    return L.hot_players(_log(spark, data_dir), threshold)


def approx_frequent_players(spark, data_dir):
    """Players with at least 1% of parsed records, found by a bounded sketch."""
    return L.approx_frequent_players(_parsed(spark, data_dir))


def repartition_log_by_player(spark, data_dir, n: int = LOG_PARTITIONS):
    """New partition and offset of each record for a layout with n partitions by key."""
    return L.partition_by_key(_log(spark, data_dir), n).select("partition", "offset", "new_partition",
                                                               "new_offset")


def replay_log_backfill(spark, data_dir, starts=None):
    """Backfill a new table by replaying each partition from its start offset."""
    out = new_work_dir(spark, "backfill") + "/events"
    L.replayed_events(_log(spark, data_dir), starts).write.parquet(out)
    return spark.read.parquet(out)


def rebuild_running_score(spark, data_dir):
    """Each player's running score rebuilt from the log: ten points per ring."""
    d = _parsed(spark, data_dir, with_log_time=True)
    r = P.running_score(d, L.LOG_ORDER, "log_time")
    return r.select("partition", "offset", "playerId", "running_score")


def carry_forward_zone(spark, data_dir):
    """Each record's zone, filled from the player's last known zone."""
    d = _parsed(spark, data_dir, with_log_time=True)
    return P.carry_zone(d, L.LOG_ORDER, "log_time").select("partition", "offset", "playerId", "zone")


def zone_transition_counts(spark, data_dir):
    """Moves from one zone to another over consecutive records of a player."""
    return P.zone_transitions(_parsed(spark, data_dir, with_log_time=True), L.LOG_ORDER, "log_time")


def score_regressions(spark, data_dir):
    """Records whose score is below the player's previous reported score."""
    d = _parsed(spark, data_dir, with_log_time=True)
    return P.score_regressions(d, L.LOG_ORDER, "log_time").select(
        "partition", "offset", "playerId", "previous_score", "currentScore")


def late_event_profile(spark, data_dir, threshold_ms: int = 3_600_000):
    """Per arrival day: late and future records and the largest lateness."""
    return P.late_event_profile(_parsed(spark, data_dir, with_log_time=True), threshold_ms)


def incremental_player_totals(spark, data_dir):
    """Per-player totals maintained by merging the log's days into a table.

    The first day is offered again afterwards, which changes nothing.
    """
    table = f"{new_work_dir(spark, 'player-totals')}/totals"
    parsed = _parsed(spark, data_dir, with_log_time=True)
    merge_days(parsed, table)
    day = times.utc_day("log_time")
    first = parsed.agg(F.min(day)).first()[0]
    return merge_days(parsed.where(day == F.lit(first)), table)


def daily_report_history(spark, data_dir):
    """Every day's telemetry report over all records logged until its end, kept in a lasting table.

    A new session then offers the last day again, which changes nothing.
    """
    history = f"{new_work_dir(spark, 'report-history')}/reports"
    extend_history(_parsed(spark, data_dir, with_log_time=True), history)
    later = spark.newSession()
    records = _parsed(later, data_dir, with_log_time=True)
    day = times.utc_day("log_time")
    return extend_history(records.where(day == records.agg(F.max(day)).scalar()), history)


# ---- all stores -------------------------------------------------------------------------------

def erase_players(spark, data_dir, players: DataFrame | None = None):
    """Erase players, by default the hot ones, from every store; rows before, erased and kept per store."""
    if players is None:
        players = hot_players(spark, data_dir).select("player")
    return erase(spark, {name: table_path(data_dir, name) for name in HOLDERS}, players, f"{new_work_dir(spark, 'erasure')}/stores")


# ---- ingress posts ----------------------------------------------------------------------------

def validate_posts(spark, data_dir):
    """Verdict and first failing rule of every raw request body."""
    use_ingress_json_rules(spark)
    return validate_events(read_table(spark, data_dir, "ingress_posts")).select("post_id", "verdict",
                                                                              "reject_reason")


def rejection_reasons_by_hour(spark, data_dir):
    """Posts per UTC hour and outcome (accepted or the rejection reason)."""
    use_ingress_json_rules(spark)
    v = validate_events(read_table(spark, data_dir, "ingress_posts"))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return v.groupBy(times.floor_to("received_at", 3600).alias("hour"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("posts"))


def extra_field_inventory(spark, data_dir):
    """Undeclared top-level keys that clients send, with how often and how large.

    Bodies that are one JSON object are exploded into their top-level members;
    a repeated key appears once per body with its last value.  Value sizes are
    UTF-8 bytes of the value re-serialised as compact JSON.
    """
    use_ingress_json_rules(spark)
    v = validate_events(read_table(spark, data_dir, "ingress_posts")).withColumn("_v", J.parse_variant("body"))
    objects = v.where(F.coalesce(F.col("reject_reason") != "malformed", F.lit(True))).select(
        "post_id", "verdict", "_v")
    members = objects.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    declared = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    extra = members.where(~F.array_contains(declared, F.col("key")))
    # The parsed object holds one member per key (the last value of a repeated
    # key), so each body counts once per field without a further grouping.
    sized = extra.select("verdict", F.col("key").alias("field"),
                         F.octet_length(archive_line_udf(F.to_json(F.col("value")))).alias("_bytes"))
    return sized.groupBy("field").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("verdict") == "accepted").alias("accepted"),
        F.max("_bytes").cast("long").alias("max_value_bytes"))


# ---- request log ------------------------------------------------------------------------------

def delivery_stats(spark, data_dir):
    """Per round: answered, unanswered and non-202 requests, elapsed time, rate."""
    return D.delivery_stats(read_table(spark, data_dir, "deliveries"))


def delivery_status_by_minute(spark, data_dir):
    """Requests per minute and response status."""
    return D.delivery_status_by_minute(read_table(spark, data_dir, "deliveries"))


def approx_delivery_latency_quantiles(spark, data_dir):
    """Estimated p50, p95 and p99 latency per round."""
    return D.approx_latency_quantiles(read_table(spark, data_dir, "deliveries"))


def acknowledged_vs_logged_by_minute(spark, data_dir):
    """Requests acknowledged with 202 against records logged, per minute."""
    return D.acknowledged_vs_logged(read_table(spark, data_dir, "deliveries"), _log(spark, data_dir))


def trace_requests_to_log(spark, data_dir):
    """Requests that were acknowledged but not logged, logged repeatedly, or logged without acknowledgement."""
    return D.traced_requests(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "traced_log"))


# ---- archive ----------------------------------------------------------------------------------

def drain_stats(spark, data_dir):
    """Per drain: lines, bytes including newlines and kilobytes."""
    return A.drain_sizes(read_table(spark, data_dir, "archive_lines"), "drain_id")


def archive_bad_lines(spark, data_dir):
    """Archive lines that do not load as events, with the reason."""
    use_ingress_json_rules(spark)
    return A.bad_lines(A.classify_lines(read_table(spark, data_dir, "archive_lines")))


def load_archive_to_table(spark, data_dir):
    """Load archive lines into an event table; quarantine lines that are not events."""
    use_ingress_json_rules(spark)
    root = new_work_dir(spark, "archive-load")
    classified = A.classify_lines(read_table(spark, data_dir, "archive_lines"))
    staged = f"{root}/classified"
    classified.select("drain_id", "line", "status", *[F.col(f"e.{n}").alias(n) for n in EVENT_FIELDS]) \
        .write.parquet(staged)
    c = spark.read.parquet(staged)
    c.where(~F.col("status").isin("kept", "blank")).select("drain_id", "line", F.col("status").alias("reason")) \
        .write.parquet(f"{root}/quarantine")
    c.where(F.col("status") == "kept").select("drain_id", *EVENT_FIELDS).write.parquet(f"{root}/events")
    return spark.read.parquet(f"{root}/events")


def reconcile_archive_with_log(spark, data_dir):
    """Events that occur a different number of times in the archive and the log."""
    use_ingress_json_rules(spark)
    archive_events = A.loaded_events(A.classify_lines(read_table(spark, data_dir, "archive_lines")))
    return A.reconcile(archive_events, _parsed(spark, data_dir))
