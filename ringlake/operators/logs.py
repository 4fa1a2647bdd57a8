"""Operators over records of the keyed log (key, value, partition, offset, log_time)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.contract import EVENT_FIELDS, LOG_PARTITIONS
from ringlake.functions import json_rules as J
from ringlake.functions import times
from ringlake.functions.codec import decode_value, evaluate_once, parse_event, parse_records, parsed_object
from ringlake.operators import ordered
from ringlake.session import use_ingress_json_rules

# Width in seconds of the time slices that split one key's ordered rows
# across tasks (see ringlake.operators.ordered).
CHUNK_SECONDS = 60

LOG_ORDER = ["log_time", "partition", "offset"]


def parse_log_records(log: DataFrame, with_log_time: bool = False) -> DataFrame:
    """Typed events of the log: decode, parse, flatten, drop incomplete records.

    Keeps partition and offset (and log_time when asked) so each event can be
    traced to its record.  A record written twice gives two rows.
    """
    keep = ["partition", "offset"] + (["log_time"] if with_log_time else [])
    return parse_records(log, keep)


def quarantine_bad_records(log: DataFrame) -> DataFrame:
    """The records the ingest drops, with the reason and the value as text.

    not_object: the value is not a JSON object; missing_player: playerId is
    absent or null; else missing_event_type.  Kept plus quarantined equals all
    records.
    """
    use_ingress_json_rules(log.sparkSession)
    text = decode_value("value")
    d = evaluate_once(log, ["partition", "offset"], value=text, e=parse_event(text))
    kept = parsed_object(F.col("e"), F.col("value")) & F.col("e.playerId").isNotNull() & F.col("e.eventType").isNotNull()
    bad = d.where(~kept)
    reason = (
        F.when(~J.is_json_object(F.col("value")), F.lit("not_object"))
        .when(F.col("e.playerId").isNull(), F.lit("missing_player"))
        .otherwise(F.lit("missing_event_type"))
    )
    return bad.select("partition", "offset", reason.alias("reason"), "value")


def duplicate_groups(log: DataFrame) -> DataFrame:
    """Groups of records with byte-equal key and value (null keys equal).

    One aggregate with map-side combining, so a heavily retried record costs
    one partial row per task, not one task holding all its copies.
    """
    return log.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset", "log_time")).alias("first"),
        F.min("log_time").alias("_t0"),
        F.max("log_time").alias("_t1"),
    )


def duplicate_record_audit(log: DataFrame) -> DataFrame:
    g = duplicate_groups(log).where(F.col("copies") >= 2)
    return g.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        times.millis_between("_t1", "_t0").cast("long").alias("span_ms"),
    )


def dedupe_retried_records(log: DataFrame) -> DataFrame:
    """Keep the first appended copy (smallest partition, offset) of each record."""
    g = duplicate_groups(log)
    return g.select("key", "value", F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"), F.col("first.log_time").alias("log_time"))


def log_partition_stats(log: DataFrame) -> DataFrame:
    return log.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("key").alias("keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )


def log_arrival_rate(log: DataFrame) -> DataFrame:
    """Records and value bytes appended per UTC second."""
    return log.groupBy(times.floor_to("log_time", 1).alias("second")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
    )


def hot_players(log: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least `threshold` of all records (null keys count in the total).

    The total is a scalar subquery, computed once and compared on every group.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    per_key = log.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    return per_key.where(F.col("records") >= F.lit(threshold) * total).select(
        F.col("key").cast("string").alias("player"), "records", (F.col("records") / total).alias("share"))


def approx_frequent_players(parsed: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Players holding at least `support` of the rows, found in bounded memory.

    At most `tracked` players are counted at a time, so an estimate can be off
    by a few rows in `tracked`; those from three quarters of the support up are
    reported, which keeps every player at the support and none below half of it.
    """
    found = parsed.agg(F.count(F.lit(1)).alias("_rows"),
                       F.expr(f"approx_top_k(playerId, {int(2 / support)}, {tracked})").alias("_top"))
    return found.select("_rows", F.inline("_top").alias("playerId", "records_estimate")).where(
        F.col("records_estimate") >= F.lit(0.75 * support) * F.col("_rows")).select("playerId", "records_estimate")


def partition_by_key(log: DataFrame, n: int = LOG_PARTITIONS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Assign records to n partitions so equal keys share one, in log order.

    new_partition hashes the key (records without a key are spread by their
    old position); new_offset numbers each new partition's records from 0 in
    (log_time, partition, offset) order, computed in parallel time slices.
    """
    new_partition = F.when(
        F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(n))
    ).otherwise(F.pmod(F.xxhash64("partition", "offset"), F.lit(n))).cast("int")
    d = log.withColumn("new_partition", new_partition)
    return ordered.position(d, ["new_partition"], LOG_ORDER, "new_offset",
                            times.bucket("log_time", chunk_seconds))


def lay_out_by_key(assigned: DataFrame, n: int) -> DataFrame:
    """Physically place records in n Spark partitions by new_partition, in offset order."""
    return assigned.repartition(n, "new_partition").sortWithinPartitions("new_partition", "new_offset")


def median_offsets(log: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Exact median offset per partition (mean of the two middle offsets when
    the count is even), computed without gathering a partition's offsets.

    Offsets are ranked in parallel slices; only the one or two middle rows of
    each partition are kept.
    """
    counts = log.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered.position(log.select("partition", "offset"), ["partition"], ["offset"], "_rank",
                              F.floor(F.col("offset") / F.lit(1 << 20)))
    middle = ranked.join(counts, "partition").where(
        (F.col("_rank") == F.floor((F.col("_n") - 1) / 2)) | (F.col("_rank") == F.ceil((F.col("_n") - 1) / 2)))
    return middle.groupBy("partition").agg(F.avg("offset").alias("start_offset"))


def replay_from(log: DataFrame, starts: DataFrame | Mapping[int, float] | None = None) -> DataFrame:
    """Records at or after each partition's start offset; partitions without a
    start are replayed whole.  `starts` is a DataFrame (partition, start_offset)
    or a mapping; by default each partition's median offset."""
    if starts is None:
        starts = median_offsets(log)
    elif isinstance(starts, Mapping):
        spark = log.sparkSession
        starts = spark.createDataFrame([(int(p), float(o)) for p, o in starts.items()],
                                       "partition int, start_offset double")
    # One row per log partition: a size bounded by the partition count.
    d = log.join(F.broadcast(starts), "partition", "left")
    return d.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")


def replayed_events(log: DataFrame, starts=None) -> DataFrame:
    """Replay, then the ingest's decode, parse and filter rules."""
    cols = ["partition", "offset", *EVENT_FIELDS]
    return parse_log_records(replay_from(log, starts)).select(*cols)


def offset_gaps(log: DataFrame, slice_offsets: int = 1 << 20) -> DataFrame:
    """Ranges of offsets missing between a partition's first and last record.

    Each record is compared with the previous offset of its partition, found
    in parallel slices of the offset range; a jump of more than one is a gap.
    """
    d = ordered.previous(log.select("partition", "offset"), ["partition"], ["offset"], "offset", "_prev",
                         F.floor(F.col("offset") / F.lit(slice_offsets)))
    gaps = d.where(F.col("offset") - F.col("_prev") > 1)
    return gaps.select("partition", (F.col("_prev") + 1).alias("first_missing"),
                       (F.col("offset") - 1).alias("last_missing"),
                       (F.col("offset") - F.col("_prev") - 1).alias("missing"))
