"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Lets try_parse_json keep the last value of a repeated key instead of failing,
# which is how the ingress treats repeated keys.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str | None = None, app_name: str = "ringlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        DUPLICATE_KEYS_CONF: "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_ingress_json_rules(spark: SparkSession) -> None:
    """Make JSON parsing inside this session keep the last of repeated keys."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/ringlake/{job}-{uuid.uuid4().hex[:12]}"
