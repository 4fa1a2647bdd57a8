"""Counts, sums and leaderboards over the event table.

Groups are exact strings: case and white space matter, and a null value forms
one group of its own.  Sorted results put the largest metric first, nulls last,
and break ties by the label ascending with a null label last, so every result
is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort descending on the metric, nulls last; ties by key ascending, nulls last."""
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last())


def by_metric(metric: str, key: str) -> list[Column]:
    """Largest metric first, nulls last; ties by key, null last."""
    return [F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()]


def total_events(df: DataFrame) -> DataFrame:
    """One row: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("total_events"))


def count_by(df: DataFrame, key: str, out: str = "event_count") -> DataFrame:
    """Rows per distinct value of `key`, largest first."""
    return order_by_metric(df.groupBy(key).agg(F.count(F.lit(1)).alias(out)), out, key)


def sum_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sum of `value` per distinct `key` (nulls ignored; null when all are null)."""
    return df.groupBy(key).agg(F.sum(value).cast("long").alias(out))


def events_by_type(df: DataFrame) -> DataFrame:
    return count_by(df, "eventType")


def events_per_zone(df: DataFrame) -> DataFrame:
    return count_by(df, "zone")


def rings_by_character(df: DataFrame) -> DataFrame:
    return order_by_metric(sum_by(df, "character", "ringsCollected", "total_rings"), "total_rings", "character")


def score_by_player(df: DataFrame) -> DataFrame:
    """Sum of currentScore per player.

    currentScore is the client's running total, so this sums running totals:
    scores 10, 30 and 60 give 100.  That is the leaderboard's definition.
    """
    return sum_by(df, "playerId", "currentScore", "total_score")


def top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The k first rows by metric with a 1-based rank.

    `orderBy(...).limit(k)` plans as a top-k (TakeOrderedAndProject): each task
    keeps its k best rows, so no full sort or single-task gather of all rows.
    """
    top = df.orderBy(*by_metric(metric, key)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*by_metric(metric, key))))
    return ranked.select(F.col("rank").cast("int"), key, metric)


def top_players(df: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the largest summed currentScore."""
    return top_k(score_by_player(df), "total_score", "playerId", k)


def top_players_by_best_score(df: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboard by each player's highest reported currentScore."""
    best = df.groupBy("playerId").agg(F.max("currentScore").alias("best_score")).where(F.col("best_score").isNotNull())
    return top_k(best, "best_score", "playerId", k)


# Sections of the daily report, in print order, with their grouping column,
# measure and title.
REPORT_SECTIONS = (
    ("total_events", None, "count", "Total events"),
    ("events_by_type", "eventType", "count", "How often each event type occurred"),
    ("top_players", "playerId", "currentScore", "Players with the highest summed scores"),
    ("events_per_zone", "zone", "count", "Where events happened"),
    ("rings_by_character", "character", "ringsCollected", "Rings by character played"),
)


def telemetry_report(df: DataFrame, top: int = 10) -> DataFrame:
    """The daily report from one scan of the table.

    All five results come from one grouping-sets aggregate, so every section
    sees the same snapshot.  Partial aggregation runs before the shuffle, so
    the five-fold row expansion never leaves the map side.  The aggregate (one
    row per group, not per event) is checkpointed to the shared checkpoint
    folder: without that, the optimizer pushes each section's filter below the
    aggregate and the table would be scanned once per section.
    Columns: section, position, label, metric.
    """
    grouped = df.groupingSets(
        [["eventType"], ["playerId"], ["zone"], ["character"], []],
        "eventType", "playerId", "zone", "character",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("currentScore").alias("_score"),
        F.sum("ringsCollected").alias("_rings"),
    )
    grouped = grouped.checkpoint(eager=True)
    # grouping_id bits follow the column order eventType, playerId, zone, character.
    gid = {"eventType": 0b0111, "playerId": 0b1011, "zone": 0b1101, "character": 0b1110}
    parts = []
    total = grouped.where(F.col("_gid") == 0b1111).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("metric"))
    parts.append(total.select(F.lit("total_events").alias("section"), F.lit(None).cast("string").alias("label"),
                              F.col("metric").cast("long")))
    for section, column, measure, _title in REPORT_SECTIONS[1:]:
        metric = {"count": "_rows", "currentScore": "_score", "ringsCollected": "_rings"}[measure]
        rows = grouped.where(F.col("_gid") == gid[column]).select(
            F.col(column).alias("label"), F.col(metric).cast("long").alias("metric"))
        if section == "top_players":
            rows = rows.orderBy(*by_metric("metric", "label")).limit(top)
        parts.append(rows.select(F.lit(section).alias("section"), "label", "metric"))
    return section_positions(reduce(DataFrame.unionByName, parts))


def section_positions(rows: DataFrame, by: tuple[str, ...] = ("section",)) -> DataFrame:
    """Add each row's position in its section.

    Labels are free text from clients, so a section can be long: rows are
    sorted into ranges, and each range counts on from the rows before it.
    """
    order = by_metric("metric", "label")
    ranges = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    ranges = ranges.checkpoint(eager=True)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(*by, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    # One row per section and range.
    return ranges.withColumn("_at", inside).join(F.broadcast(starts), [*by, "_range"]).select(
        *by, (F.col("_before") + F.col("_at")).cast("int").alias("position"), "label", "metric")


def report_lines(report: DataFrame) -> Iterator[str]:
    """Lines of the report: the total with thousands separators, then one titled table per section with all its rows.

    Sections can be long, so rows are read in order while lines are taken.
    """
    place = F.array_position(F.array(*(F.lit(section[0]) for section in REPORT_SECTIONS)), F.col("section"))
    rows = iter(report.orderBy(place, "position").toLocalIterator())
    yield f"{next(rows)['metric']:,} events"
    row = next(rows, None)
    for section, column, _measure, title in REPORT_SECTIONS[1:]:
        yield from ("", title, f"{'metric':>16}  {column}")
        while row is not None and row["section"] == section:
            metric = "-" if row["metric"] is None else format(row["metric"], ",")
            yield f"{metric:>16}  {'(none)' if row['label'] is None else row['label']}"
            row = next(rows, None)


def render_report(report: DataFrame) -> str:
    """The whole text of a report that fits in memory."""
    return "\n".join(report_lines(report))


def print_report(report: DataFrame) -> None:
    """Print the report line by line."""
    for line in report_lines(report):
        print(line)


def zone_event_type_rollup(df: DataFrame) -> DataFrame:
    """Counts per (zone, eventType), per zone, and in total, from one rollup.

    `level` tells a subtotal from a group whose value is null.
    """
    r = df.rollup("zone", "eventType").agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("events"))
    level = F.when(F.col("_gid") == 0, "zone_type").when(F.col("_gid") == 1, "zone").otherwise("total")
    return r.select(level.alias("level"), "zone", "eventType", "events")


def normalised_label(c: Column) -> Column:
    """A label folded to lower case with runs of white space (non-breaking
    spaces included) collapsed to one space and trimmed."""
    return F.lower(F.trim(F.regexp_replace(c, "[\\s\\u00A0]+", " ")))


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of `column` that normalise to the same label as another value.

    One row per spelling of each label that has two or more spellings, with
    its row count and the label's most frequent spelling (ties by spelling).
    Spellings are few per label, so the per-label window is small.
    """
    per = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("events"))
    per = per.withColumn("normalised", normalised_label(F.col(column)))
    w = Window.partitionBy("normalised")
    ranked = per.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("events").desc(), F.col(column).asc())))
    canonical = ranked.where(F.col("_r") == 1).select("normalised", F.col(column).alias("canonical"))
    return ranked.where(F.col("_n") >= 2).join(canonical, "normalised").select(
        "normalised", F.col(column).alias("spelling"), "events", "canonical")
