"""A clean event table for analysts, built from the raw one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.contract import EVENT_FIELDS, INTEGER_FIELDS
from ringlake.functions import times
from ringlake.operators.players import with_event_time
from ringlake.operators.reports import spelling_variants
from ringlake.sources.versions import current_version, publish_version

DAY_PARTS = 16
CLEAN_FIELDS = ["playerId", "event_time", "day", *EVENT_FIELDS[2:]]


def respelled(events: DataFrame, column: str, counted: DataFrame) -> DataFrame:
    """events with each value of `column` in the most frequent of its spellings among the `counted` rows."""
    others = spelling_variants(counted, column).where(F.col("spelling") != F.col("canonical")).select(
        F.col("spelling").alias("_spelling"), F.col("canonical").alias("_canonical"))
    found = events.join(others, F.col(column) == F.col("_spelling"), "left")
    return found.withColumn(column, F.coalesce("_canonical", column)).drop("_spelling", "_canonical")


def judged_events(events: DataFrame) -> DataFrame:
    """One row per distinct event, with event_time, day and the reason to set it aside, if any: no_time or negative."""
    distinct = with_event_time(events.select(*EVENT_FIELDS).distinct())
    negative = F.greatest(*(F.coalesce(F.col(c) < 0, F.lit(False)) for c in INTEGER_FIELDS))
    return distinct.withColumn("day", times.utc_day("event_time")).withColumn(
        "reason", F.when(F.col("event_time").isNull(), "no_time").when(negative, "negative"))


def build_clean_table(events: DataFrame, store: str) -> dict[str, str]:
    """Replace the clean events and the events set aside in `store`; returns the paths of both.

    Copies of an event are removed, event times are real, and zones and event
    types have one spelling each.  The clean table is divided by day.  Readers
    keep the tables of the run before until both new ones are complete.
    """
    spark = events.sparkSession
    run = f"{store}/data-{uuid.uuid4().hex[:12]}"
    tables = {"events": f"{run}/events", "set_aside": f"{run}/set_aside"}
    judged_events(events).write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.where("reason IS NOT NULL").select(*EVENT_FIELDS, "reason").write.parquet(tables["set_aside"])
    clean = respelled(respelled(judged.where("reason IS NULL"), "zone", events), "eventType", events).select(*CLEAN_FIELDS)
    # A day's rows go to a few files, also where one player sends most of them.
    clean.repartition("day", F.pmod(F.xxhash64("playerId", "event_time"), F.lit(DAY_PARTS))).write.partitionBy("day").parquet(tables["events"])
    publish_version(spark, store, tables)
    return tables


def read_clean_table(spark: SparkSession, store: str, name: str = "events") -> DataFrame:
    """The newest version of the clean events, or of those set aside."""
    table = spark.read.parquet(current_version(spark, store)[name])
    return table.select(*CLEAN_FIELDS) if name == "events" else table
