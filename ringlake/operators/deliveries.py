"""The load client's request log: per-round and per-minute delivery figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.functions import times


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Per round: answered, unanswered and non-202 requests, elapsed time, rate.

    Any response counts as sent; only a request without one counts as failed.
    rps rounds half away from zero, in whole numbers, and is null when no time elapsed.
    """
    g = deliveries.groupBy("round_id").agg(
        F.count_if(F.col("status").isNotNull()).alias("sent"),
        F.count_if(F.col("status").isNull()).alias("failed"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 202)).alias("unexpected"),
        (F.max("finished_ms") - F.min("started_ms")).alias("elapsed_ms"),
    )
    rate = F.when(F.col("elapsed_ms") != 0,
                  F.expr("sign(elapsed_ms) * ((2000 * sent + abs(elapsed_ms)) div (2 * abs(elapsed_ms)))").cast("long"))
    return g.select("round_id", "sent", "failed", "unexpected", F.col("elapsed_ms").cast("long"),
                    rate.alias("rps"))


def delivery_status_by_minute(deliveries: DataFrame) -> DataFrame:
    """Requests per UTC minute of sending and status (no response is its own status)."""
    latency = F.col("finished_ms") - F.col("started_ms")
    return deliveries.groupBy(times.epoch_millis_floor_to("started_ms", 60).alias("minute"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("finished_ms").isNotNull(), latency)).cast("long").alias("answered_ms"),
    )


def approx_latency_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile latency per round, in bounded memory.

    percentile_approx keeps a compact quantile summary per group; with
    accuracy 10000 a value's rank is within answered/10000 of the exact rank.
    """
    d = deliveries.where(F.col("finished_ms").isNotNull()).withColumn(
        "latency", F.col("finished_ms") - F.col("started_ms"))
    g = d.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("answered"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return g.select("round_id", "answered", *[F.col("q")[i].cast("long").alias(n)
                                               for i, n in enumerate(["p50", "p95", "p99"])])


def acknowledged_vs_logged(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC minute: requests acknowledged with 202 against records in the log.

    Both sides are aggregated to one row per minute before they meet, so the
    join is between two small tables.
    """
    acked = deliveries.where(F.col("status") == 202).groupBy(
        times.epoch_millis_floor_to("started_ms", 60).alias("minute")).agg(F.count(F.lit(1)).alias("acknowledged"))
    logged = log.groupBy(times.floor_to("log_time", 60).alias("minute")).agg(F.count(F.lit(1)).alias("logged"))
    j = acked.join(logged, "minute", "full_outer")
    a = F.coalesce(F.col("acknowledged"), F.lit(0))
    b = F.coalesce(F.col("logged"), F.lit(0))
    return j.select("minute", a.alias("acknowledged"), b.alias("logged"), (a - b).alias("gap"))


def traced_requests(deliveries: DataFrame, traced: DataFrame) -> DataFrame:
    """Requests whose acknowledgement and log records disagree.

    lost: acknowledged with 202, but no record.  repeated: acknowledged, and
    several records.  unacknowledged: a record, but another status or none.
    Records without a request, or of unknown requests, are ignored.
    """
    # Records are counted before the join, so each request meets one row at most.
    records = traced.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.count(F.lit(1)).alias("records"))
    found = deliveries.join(records, "request_id", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    acknowledged = F.coalesce(F.col("status") == 202, F.lit(False))
    outcome = (F.when(acknowledged & (F.col("records") == 0), "lost").when(acknowledged & (F.col("records") > 1), "repeated")
               .when(~acknowledged & (F.col("records") > 0), "unacknowledged"))
    return found.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select(
        "request_id", "round_id", "player_id", "status", "outcome", "records")
