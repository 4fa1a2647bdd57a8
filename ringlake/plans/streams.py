"""Streaming jobs run to completion over a folder of tables.

Each job streams a table of the data folder with an available-now trigger,
so it consumes everything present and stops, then returns what its sinks
hold.  Outputs and checkpoints go under a fresh folder below the cluster's
shared spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.contract import EVENT_FIELDS
from ringlake.session import new_work_dir, use_ingress_json_rules
from ringlake.sources.tables import table_path
from ringlake.streaming import drain as DR
from ringlake.streaming import stateful as S
from ringlake.streaming.ingest import fan_out, ingest_stream, run_to_end


def ingest_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into the event table; return the table."""
    root = new_work_dir(spark, "ingest")
    run_to_end(ingest_stream(spark, table_path(data_dir, "event_log"), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*EVENT_FIELDS)


def fan_out_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent consumers of one log (table ingest, raw archive) and what each read."""
    root = new_work_dir(spark, "fan-out")
    consumers = {"table": f"{root}/table", "archive": f"{root}/archive"}
    for q in fan_out(spark, table_path(data_dir, "event_log"), consumers, f"{root}/checkpoints"):
        run_to_end(q)
    stats = None
    for kind, out in consumers.items():
        s = spark.read.parquet(f"{out}/stats").drop("batch")
        stats = s if stats is None else stats.unionByName(s)
    return stats.groupBy("consumer", "partition").agg(
        F.sum("records").cast("long").alias("records"), F.sum("written").cast("long").alias("written"),
        F.max("max_offset").alias("max_offset"))


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per type kept in streaming state; the final emitted table."""
    root = new_work_dir(spark, "stream-counts")
    run_to_end(S.stream_event_counts(spark, table_path(data_dir, "event_log"), f"{root}/out", f"{root}/checkpoint"))
    return S.latest(spark, f"{root}/out").select("eventType", "event_count")


def stream_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live leaderboard after the whole log has streamed in."""
    root = new_work_dir(spark, "stream-top")
    run_to_end(S.stream_top_players(spark, table_path(data_dir, "event_log"), f"{root}/out", f"{root}/totals",
                                    f"{root}/checkpoint"))
    return S.latest(spark, f"{root}/out").select("rank", "playerId", "total_score")


def stream_player_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player one-day windows emitted as the watermark closes them."""
    root = new_work_dir(spark, "stream-windows")
    run_to_end(S.stream_window_totals(spark, table_path(data_dir, "event_log"), f"{root}/out",
                                      f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the streaming ingress gate once every post is consumed."""
    use_ingress_json_rules(spark)
    root = new_work_dir(spark, "stream-gate")
    run_to_end(S.stream_validate_posts(spark, table_path(data_dir, "ingress_posts"), root, f"{root}/checkpoint"))
    return S.all_batches(spark, f"{root}/verdicts")


def stream_drain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the archive drain: posts read, and events and bytes written to the archive."""
    use_ingress_json_rules(spark)
    root = new_work_dir(spark, "stream-drain")
    run_to_end(DR.drain_backlog(spark, table_path(data_dir, "ingress_posts"), f"{root}/archive",
                                f"{root}/stats", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/stats").where(F.col("batch").isNotNull()).select(
        "batch_id", "posts", "events", "bytes", "kb")
