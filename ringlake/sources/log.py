"""The keyed event log.

Offline the log is a folder of Parquet files with a Kafka consumer's column
names (key, value, partition, offset, log_time), so the same decoding works on
either.  With the Kafka connector on the class path, `fmt="kafka"` reads a
topic instead; that path cannot be exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.contract import LOG_PARTITIONS, LOG_SCHEMA
from ringlake.functions import json_rules as J
from ringlake.functions import times
from ringlake.operators import ordered
from ringlake.sources.tables import stream_path


def read_log_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream from its earliest record.

    Kafka: `source` is the topic; reading starts at the earliest offset and
    carries on if old offsets have expired.  Parquet: `source` is a folder or
    a single file of log records.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest").option("failOnDataLoss", "false"))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select("key", "value", "partition", "offset",
                                    F.col("timestamp").alias("log_time"))
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(stream_path(source))


def key_partition(key: Column, n: int = LOG_PARTITIONS) -> Column:
    """The log partition of a key: all records of one key share one partition."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def keyed_records(accepted: DataFrame, player: Column, body: Column, time_col: str, tiebreak: str,
                  n: int = LOG_PARTITIONS, first_offsets: DataFrame | None = None,
                  chunk_seconds: int = 60) -> DataFrame:
    """Log records for accepted events: key = player id bytes, value = compact JSON.

    Offsets number each partition's records in (time_col, tiebreak) order,
    continuing from `first_offsets` (partition, next_offset) when given, else
    from 0.  Positions are computed in parallel time slices, so a hot
    partition is still numbered by many tasks.
    """
    d = accepted.withColumn("key", F.encode(player, "UTF-8"))
    d = d.withColumn("value", F.encode(J.compact_json_text(body), "UTF-8"))
    d = d.withColumn("partition", key_partition(F.col("key"), n))
    d = ordered.position(d, ["partition"], [time_col, tiebreak], "offset", times.bucket(time_col, chunk_seconds))
    if first_offsets is not None:
        # One row per log partition.
        d = d.join(F.broadcast(first_offsets), "partition", "left").withColumn(
            "offset", F.col("offset") + F.coalesce(F.col("next_offset"), F.lit(0))).drop("next_offset")
    return d


def publish_log(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append records to the log: a Parquet folder, or a Kafka topic by name."""
    if fmt == "kafka":
        w = records.select("key", "value").write.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    records.write.mode("append").parquet(target)


def next_offsets(log: DataFrame) -> DataFrame:
    """(partition, next_offset) of an existing log, for a writer that appends."""
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
