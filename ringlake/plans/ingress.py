"""Ingress jobs: gate raw posts, publish accepted events, archive them, report.

Each job takes (spark, data_dir) with `ingress_posts.parquet` in data_dir and
writes its log, quarantine or archive under a fresh folder below the
cluster's shared spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.contract import LOG_PARTITIONS
from ringlake.functions import json_rules as J
from ringlake.functions.js_json import archive_line_udf
from ringlake.operators import archive as A
from ringlake.operators import reports as R
from ringlake.operators.validate import ACCEPTED, validate_events
from ringlake.session import new_work_dir, use_ingress_json_rules
from ringlake.sources.log import keyed_records, publish_log
from ringlake.sources.tables import read_table, table_path
from ringlake.streaming.drain import drain_backlog, drained_lines
from ringlake.streaming.ingest import ingest_stream, run_to_end

GATE_COLUMNS = ["post_id", "verdict", "reject_reason", "key", "value", "partition", "offset"]


def gate_posts(posts: DataFrame, n: int = LOG_PARTITIONS, shortest_numbers: bool = False) -> DataFrame:
    """Validate every post and give each accepted one its log record.

    Numbers are published as sent, or in shortest form (1.0 and 1e3 become 1
    and 1000), which rounds those beyond double precision.

    Rejected posts keep null key, value, partition and offset.  Offsets number
    each partition from 0 in (received_at, post_id) order.
    """
    v = validate_events(posts)
    accepted = v.where(F.col("verdict") == ACCEPTED)
    player = F.try_variant_get(J.parse_variant("body"), "$.playerId", "string")
    published = archive_line_udf(F.col("body")) if shortest_numbers else F.col("body")
    records = keyed_records(accepted, player, published, "received_at", "post_id", n)
    rejected = v.where(F.col("verdict") != ACCEPTED).select(
        *v.columns, F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    return records.unionByName(rejected)


def run_gate(spark: SparkSession, posts: DataFrame, root: str, n: int = LOG_PARTITIONS,
             shortest_numbers: bool = False) -> dict[str, str]:
    """Gate posts once, then write the log, the quarantine and the verdicts.

    The gate is computed and written once; the log and quarantine are cheap
    projections of that written result.
    """
    use_ingress_json_rules(spark)
    paths = {"gate": f"{root}/gate", "log": f"{root}/log", "quarantine": f"{root}/quarantine"}
    gate_posts(posts, n, shortest_numbers).select(*GATE_COLUMNS, "received_at", "body").write.parquet(paths["gate"])
    g = spark.read.parquet(paths["gate"])
    publish_log(g.where(F.col("verdict") == ACCEPTED).select(
        "key", "value", "partition", "offset", F.col("received_at").alias("log_time"), "post_id"), paths["log"])
    g.where(F.col("verdict") != ACCEPTED).select("post_id", "received_at", "body", "reject_reason") \
        .write.parquet(paths["quarantine"])
    return paths


def gate_and_publish_posts(spark, data_dir):
    """Validate posts, publish accepted ones keyed by player, quarantine the rest."""
    root = new_work_dir(spark, "gate")
    paths = run_gate(spark, read_table(spark, data_dir, "ingress_posts"), root)
    return spark.read.parquet(paths["gate"]).select(*GATE_COLUMNS)


def publish_accepted_to_log(spark, data_dir):
    """Append accepted posts to a new three-partition log; one row per record."""
    root = new_work_dir(spark, "publish")
    paths = run_gate(spark, read_table(spark, data_dir, "ingress_posts"), root)
    return spark.read.parquet(paths["log"]).select("post_id", "key", "value", "partition", "offset")


def posts_to_report(spark, data_dir):
    """End to end: gate posts, publish, ingest the log into a table, report over it."""
    root = new_work_dir(spark, "posts-to-report")
    paths = run_gate(spark, read_table(spark, data_dir, "ingress_posts"), root, shortest_numbers=True)
    run_to_end(ingest_stream(spark, paths["log"], f"{root}/table", f"{root}/checkpoints/ingest"))
    return R.telemetry_report(spark.read.parquet(f"{root}/table"))


def drain_posts_to_archive(spark, data_dir):
    """Archive accepted posts as UTF-8 lines; events and size per ten seconds of arrival.

    What has gathered is drained at start-up, and what came since at shutdown;
    a drain without accepted posts writes nothing.
    """
    root = new_work_dir(spark, "drain")
    folders = [f"{root}/{name}" for name in ("archive", "drains", "checkpoint")]
    for _ in ("start-up", "shutdown"):
        run_to_end(drain_backlog(spark, table_path(data_dir, "ingress_posts"), *folders))
    return A.drain_sizes(drained_lines(spark, folders[1]), "drain_start")
