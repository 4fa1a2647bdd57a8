"""A per-player totals table that outlives the runs that merge new days into it.

The table folder holds one folder of totals per merge, and `merges`, the record
of which day each merge added and where its totals are.  A merge counts once
its record is written, so a run that fails before leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions import times
from ringlake.operators import players as P
from ringlake.sources.versions import read_if_there

TOTALS_SCHEMA = "playerId string, events long, rings long, best_score int, last_log_time timestamp"
MERGES_SCHEMA = "version long, batch_day date, totals string"
DAY_PARTS = 64


def read_merges(spark: SparkSession, table: str) -> DataFrame:
    """The days merged so far, one row each; none before the first merge."""
    return read_if_there(spark, f"{table}/merges", MERGES_SCHEMA)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals after the last merge."""
    last = read_merges(spark, table).orderBy(F.col("version").desc()).first()
    if last is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table}/{last['totals']}")


def merge_days(records: DataFrame, table: str) -> DataFrame:
    """Upsert the UTC days of log_time that the table does not hold yet, one after the other; return the new totals.

    Days merged before are skipped, so offering a day again changes nothing;
    offer a day once it is complete.  Each day is an upsert and a merge of its
    own, so a run that fails keeps the days before.  One run may merge into a
    table at a time.
    """
    spark = records.sparkSession
    merges = read_merges(spark, table)
    # One row per day.
    known = F.broadcast(merges.select(F.col("batch_day").alias("_day")))
    new = records.withColumn("batch_day", times.utc_day("log_time")).join(
        known, F.col("batch_day").eqNullSafe(F.col("_day")), "left_anti")
    name = uuid.uuid4().hex[:12]
    # Each day's batch is in files of its own, so that its merge reads no other.
    batches = P.player_totals(new, ["batch_day"])
    batches.repartition("batch_day", F.pmod(F.xxhash64("playerId"), F.lit(DAY_PARTS))) \
        .write.partitionBy("batch_day").parquet(f"{table}/days-{name}")
    days = spark.read.schema(f"{TOTALS_SCHEMA}, batch_day date").parquet(f"{table}/days-{name}")
    version = merges.agg(F.max("version")).first()[0] or 0
    totals = read_totals(spark, table)
    for (day,) in days.select("batch_day").distinct().orderBy("batch_day").collect():
        version += 1
        merged = f"totals-{name}-{version}"
        batch = days.where(F.col("batch_day").eqNullSafe(F.lit(day).cast("date")))
        P.merge_player_totals(totals, batch).write.parquet(f"{table}/{merged}")
        spark.createDataFrame([(version, day, merged)], MERGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/merges")
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table}/{merged}")
    return totals
