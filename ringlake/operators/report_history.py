"""The daily reports of all days, each over all history up to its day.

The history is a folder with one sub-folder per run: the reports that the run
added, and the running totals after its last day.  A run counts once its record
is written, so a run that fails leaves the history as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions import times
from ringlake.operators.reports import REPORT_SECTIONS, by_metric, section_positions
from ringlake.sources.versions import read_if_there

RUNS_SCHEMA = "number long, last_day date, path string"
TOTALS_SCHEMA = "section string, label string, metric long"
REPORT_SCHEMA = "report_day date, section string, position int, label string, metric long"
# Days whose reports are made together.
DAYS_AT_ONCE = 16


def read_runs(spark: SparkSession, history: str) -> DataFrame:
    return read_if_there(spark, f"{history}/runs", RUNS_SCHEMA)


def read_reports(spark: SparkSession, history: str) -> DataFrame:
    """Every report line of every day so far."""
    # One row per run.
    paths = [f"{r['path']}/reports" for r in read_runs(spark, history).select("path").collect()]
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)


def daily_changes(records: DataFrame) -> DataFrame:
    """(day, section, label, metric): what each UTC day of log_time adds to the sections of the report, from one scan."""
    columns = [column for _, column, _, _ in REPORT_SECTIONS if column]
    rows = records.select(times.utc_day("log_time").alias("day"), *columns, "currentScore", "ringsCollected")
    sums = rows.groupingSets([["day"], *(["day", c] for c in columns)], "day", *columns).agg(
        F.grouping_id().alias("_id"), F.count(F.lit(1)).alias("count"), F.sum("currentScore").alias("currentScore"),
        F.sum("ringsCollected").alias("ringsCollected"))
    section = label = metric = None
    for name, column, measure, _ in REPORT_SECTIONS:
        # A bit of the grouping id is set for each column that a row is not grouped by.
        grouped = F.col("_id") == sum(1 << i for i, c in enumerate(reversed(columns)) if c != column)
        section = F.when(grouped, name) if section is None else section.when(grouped, name)
        value = F.col(column) if column else F.lit(None).cast("string")
        label = F.when(grouped, value) if label is None else label.when(grouped, value)
        metric = F.when(grouped, F.col(measure)) if metric is None else metric.when(grouped, F.col(measure))
    return sums.select("day", section.alias("section"), label.alias("label"), metric.cast("long").alias("metric"))


def reports_of(changes: DataFrame, last: dt.date, top: int = 10) -> DataFrame:
    """The reports of all days from the first of `changes` to `last`, from what each day adds."""
    days = F.explode(F.sequence("day", F.lit(last)))
    totals = changes.select(days.alias("report_day"), "section", "label", "metric").groupBy("report_day", "section", "label").agg(
        F.sum("metric").alias("metric"))
    players = F.col("section") == "top_players"
    best = totals.where(players).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("report_day").orderBy(*by_metric("metric", "label")))).where(F.col("_rank") <= top)
    return section_positions(best.drop("_rank").unionByName(totals.where(~players)), ("report_day", "section"))


def extend_history(records: DataFrame, history: str) -> DataFrame:
    """Add the reports of all days of log_time after the last one reported; returns all reports.

    Days between without records have a report too.  Only records of new days
    are read into the totals, so a day that is offered again changes nothing.
    One run may extend a history at a time; offer a day once it is complete.
    """
    spark = records.sparkSession
    last = read_runs(spark, history).orderBy(F.col("number").desc()).first()
    run = f"{history}/run-{uuid.uuid4().hex[:12]}"
    day = times.utc_day("log_time")
    daily_changes(records.where(day > F.lit(last["last_day"])) if last else records).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    first, end = changes.agg(F.min("day"), F.max("day")).first()
    if end is None:
        return read_reports(spark, history)
    number, totals = 0, None
    if last:
        first, number = last["last_day"] + dt.timedelta(days=1), last["number"]
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{last['path']}/totals")
    while first <= end:
        until, number = min(end, first + dt.timedelta(days=DAYS_AT_ONCE - 1)), number + 1
        part = changes.where(F.col("day").between(F.lit(first), F.lit(until)))
        if totals is not None:
            part = part.unionByName(totals.select(F.lit(first).alias("day"), "section", "label", "metric"))
        path = f"{run}/until-{until}"
        reports_of(part, until).select("report_day", "section", "position", "label", "metric").write.parquet(f"{path}/reports")
        part.groupBy("section", "label").agg(F.sum("metric").alias("metric")).write.parquet(f"{path}/totals")
        spark.createDataFrame([(number, until, path)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{history}/runs")
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals")
        first = until + dt.timedelta(days=1)
    return read_reports(spark, history)
