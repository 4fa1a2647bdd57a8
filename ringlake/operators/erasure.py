"""Erasing players from every place that holds their events.

A row belongs to a player if its player column is the player's id, or if the id
stands in double quotes anywhere in its text, whether or not that text is valid
JSON.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.sources.versions import current_version, publish_version


class Holder(NamedTuple):
    """Where a table names players: a column with the id, a column with text, or both."""

    player: str | None
    text: str | None


HOLDERS = {
    "event_log": Holder("key", "value"),
    "game_events": Holder("playerId", None),
    "ingress_posts": Holder(None, "body"),
    "archive_lines": Holder(None, "line"),
    "deliveries": Holder("player_id", None),
}


def quoted_parts(text: Column, quotes: int = 0) -> Column:
    """Every part of the text that stands between two double quotes and holds `quotes` others."""
    pieces = F.split(text, '"')
    last = F.size(pieces) - 1 - quotes
    parts = F.transform(F.sequence(F.lit(2), last), lambda at: F.array_join(F.slice(pieces, at, quotes + 1), '"'))
    return F.array_distinct(F.when(last >= 2, parts).otherwise(F.array().cast("array<string>")))


def naming(rows: DataFrame, holder: Holder, players: DataFrame) -> list[tuple[str, DataFrame]]:
    """For each column that can name a player: the values, as text, that name one of `players` (a column player).

    Ids are compared by joins, so there may be any number of them; Spark
    broadcasts them only if they are few.
    """
    found = []
    if holder.player:
        found.append((holder.player, players.select(F.col("player").alias("_value"))))
    if holder.text:
        texts = rows.select(F.col(holder.text).cast("string").alias("_value")).where(F.col("_value").contains('"'))
        # Ids with a quote inside span several pieces of a text.  One row per number of quotes that occurs in an id.
        quotes = players.select((F.length("player") - F.length(F.replace("player", F.lit('"')))).alias("n")).distinct().collect()
        for (n,) in quotes:
            parts = texts.select("_value", F.explode(quoted_parts(F.col("_value"), n)).alias("player"))
            found.append((holder.text, parts.join(players, "player", "left_semi").select("_value")))
    return found


def without(rows: DataFrame, holder: Holder, players: DataFrame) -> DataFrame:
    """The rows that belong to none of the players, unchanged."""
    for column, values in naming(rows, holder, players):
        # Equal texts name the same players, so a text's digest tells which rows go.
        gone = values.select(F.sha2("_value", 256).alias("_gone")).distinct()
        rows = rows.join(gone, F.sha2(F.col(column).cast("string"), 256) == F.col("_gone"), "left_anti")
    return rows


def erase_players(spark: SparkSession, tables: dict[str, str], players: DataFrame, store: str) -> DataFrame:
    """Write every table anew without the rows of `players` (a column player), as the next version of `store`.

    `tables` gives the Parquet path of each table for the first run; later
    runs continue from the store's own newest version.  Readers keep the old
    tables until all new ones are written and checked.  Returns a row per
    table: store, total_rows before, erased and kept.  Empty and null ids are
    ignored; a row that names several players is erased once.
    """
    tables = {**tables, **current_version(spark, store)}
    run = f"{store}/data-{uuid.uuid4().hex[:12]}"
    players.where("player <> ''").select("player").distinct().write.parquet(f"{run}/players")
    players = spark.read.parquet(f"{run}/players")
    new = {name: f"{run}/{name}" for name in tables}
    counts = []
    for name, path in tables.items():
        rows = spark.read.parquet(path)
        without(rows, HOLDERS[name], players).write.parquet(new[name])
        kept = spark.read.schema(rows.schema).parquet(new[name])
        for column, values in naming(kept, HOLDERS[name], players):
            if not kept.select(F.col(column).cast("string").alias("_value")).join(values, "_value", "left_semi").isEmpty():
                raise RuntimeError(f"{name} still names an erased player")
        counts.append((name, rows.count(), kept.count()))
    publish_version(spark, store, new)
    return spark.createDataFrame([(name, before, before - after, after) for name, before, after in counts],
                                 "store string, total_rows long, erased long, kept long")
