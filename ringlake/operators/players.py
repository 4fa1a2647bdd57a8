"""Per-player analytics: running scores, zones, windows, sessions, profiles.

Order-sensitive operators take an explicit order, because the log does not
promise one; they run through ringlake.operators.ordered so that a player who
sends a large share of all events is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlake.functions import times
from ringlake.operators import ordered

CHUNK_SECONDS = 3600
POINTS_PER_RING = 10


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, the instant the timestamp text names (null when invalid)."""
    return df.withColumn("event_time", times.event_time("timestamp"))


def valid_times(df: DataFrame) -> DataFrame:
    """Rows whose timestamp is a valid ISO-8601 instant, with `event_time`."""
    return with_event_time(df).where(F.col("event_time").isNotNull())


def running_score(df: DataFrame, order: list[str], time_col: str, points: int = POINTS_PER_RING,
                  chunk_seconds: int = CHUNK_SECONDS, out: str = "running_score") -> DataFrame:
    """Score that starts at 0 and gains rings x points, including this event.

    Null rings add 0; negative rings count as they are.  `time_col` must not
    decrease along `order`; it slices a player's rows for parallel work.
    """
    value = F.col("ringsCollected").cast("long") * F.lit(points)
    return ordered.running_sum(df, ["playerId"], order, value, out, times.bucket(time_col, chunk_seconds))


def carry_zone(df: DataFrame, order: list[str], time_col: str, chunk_seconds: int = CHUNK_SECONDS,
               out: str = "zone") -> DataFrame:
    """A player stays in a zone until an event shows a new one.

    The event's own zone when non-null (any spelling is a value), else the
    player's latest earlier non-null zone, else null.
    """
    d = ordered.carry_forward(df.withColumnRenamed("zone", "_zone_sent"), ["playerId"], order, "_zone_sent",
                              out, times.bucket(time_col, chunk_seconds))
    return d.drop("_zone_sent")


def zone_transitions(df: DataFrame, order: list[str], time_col: str,
                     chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Count moves between zones over consecutive non-null-zone events of a player."""
    d = ordered.previous(df.where(F.col("zone").isNotNull()), ["playerId"], order, "zone", "from_zone",
                         times.bucket(time_col, chunk_seconds))
    moves = d.where(F.col("from_zone").isNotNull() & (F.col("from_zone") != F.col("zone")))
    return moves.groupBy("from_zone", F.col("zone").alias("to_zone")).agg(F.count(F.lit(1)).alias("transitions"))


def score_regressions(df: DataFrame, order: list[str], time_col: str,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Events whose score is below the player's previous reported score."""
    d = ordered.previous(df.where(F.col("currentScore").isNotNull()), ["playerId"], order, "currentScore",
                         "previous_score", times.bucket(time_col, chunk_seconds))
    return d.where(F.col("currentScore") < F.col("previous_score"))


def player_window_totals(df: DataFrame, duration: str = "1 day") -> DataFrame:
    """Events and rings per player and tumbling event-time window (UTC-aligned)."""
    d = valid_times(df)
    g = d.groupBy("playerId", F.window("event_time", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("ringsCollected").cast("long").alias("rings"))
    return g.select("playerId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "rings")


def player_sessions(df: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Sessions of each player: a gap longer than `gap_seconds` starts a new one.

    A gap of exactly the limit stays in the session; event types do not delimit
    sessions.  Rows are first combined per (player, event time), which shrinks
    the data before the shuffle and makes each player's times strictly
    increasing, so repeated rows cannot be split between sessions.
    """
    d = valid_times(df).groupBy("playerId", "event_time").agg(
        F.count(F.lit(1)).alias("_events"), F.sum("ringsCollected").alias("_rings"))
    d = ordered.gap_segments(d, ["playerId"], "event_time", gap_seconds * 1_000_000, "session_start",
                             times.bucket("event_time", chunk_seconds))
    return d.groupBy("playerId", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("_events").cast("long").alias("events"),
        F.sum("_rings").cast("long").alias("rings"))


def session_length_distribution(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of session start: sessions, and estimated median and 90th
    percentile of session length (seconds) and of events per session."""
    d = sessions.withColumn("_len", F.unix_seconds("session_end") - F.unix_seconds("session_start"))
    g = d.groupBy(times.utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("_len", [0.5, 0.9], accuracy).alias("_l"),
        F.percentile_approx("events", [0.5, 0.9], accuracy).alias("_e"))
    return g.select("day", "sessions", F.col("_l")[0].alias("p50_seconds"), F.col("_l")[1].alias("p90_seconds"),
                    F.col("_e")[0].alias("p50_events"), F.col("_e")[1].alias("p90_events"))


def player_summary(df: DataFrame) -> DataFrame:
    d = with_event_time(df)
    return d.groupBy("playerId").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("ringsCollected").cast("long").alias("rings"),
        F.max("currentScore").alias("best_score"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("character").alias("characters"),
        F.countDistinct("zone").alias("zones"),
    )


def character_conflicts(df: DataFrame) -> DataFrame:
    """Players reported with two or more characters, with the sorted list.

    Pairs are de-duplicated first, so a player's list holds distinct values only.
    """
    pairs = df.where(F.col("character").isNotNull()).select("playerId", "character").distinct()
    g = pairs.groupBy("playerId").agg(F.count(F.lit(1)).alias("characters"),
                                      F.array_sort(F.collect_list("character")).alias("character_list"))
    return g.where(F.col("characters") >= 2)


def daily_event_counts(df: DataFrame) -> DataFrame:
    d = valid_times(df)
    return d.groupBy(times.utc_day("event_time").alias("day"), "eventType").agg(F.count(F.lit(1)).alias("events"))


def daily_active_players(df: DataFrame) -> DataFrame:
    d = valid_times(df)
    return d.groupBy(times.utc_day("event_time").alias("day")).agg(
        F.countDistinct("playerId").alias("players"), F.count(F.lit(1)).alias("events"))


def approx_daily_active_players(df: DataFrame, sketch_size: int = 14) -> DataFrame:
    """Estimate of distinct players per day from a HyperLogLog sketch of 2^sketch_size cells, exact for small days."""
    d = valid_times(df)
    return d.groupBy(times.utc_day("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("playerId", sketch_size)).cast("long").alias("players_estimate"),
        F.count(F.lit(1)).alias("events"))


def retention_cohorts(df: DataFrame) -> DataFrame:
    """Of the players first seen on a day, how many are active N days later.

    One pass: player-days are de-duplicated, each player's first day comes
    from a window over those few rows per player, and the cohort size is the
    day-0 count (every player is active on their first day).
    """
    active = valid_times(df).select("playerId", times.utc_day("event_time").alias("day")).distinct()
    d = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("playerId")))
    counts = d.groupBy("cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("players"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("players"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_offset", "players", size.alias("cohort_size"))


def late_event_profile(parsed: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Per UTC day of arrival: records, late and future arrivals, largest lateness."""
    d = with_event_time(parsed).where(F.col("event_time").isNotNull())
    d = d.withColumn("_late_ms", times.millis_between("log_time", "event_time"))
    return d.groupBy(times.utc_day("log_time").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late_ms") > threshold_ms).alias("late"),
        F.count_if(F.col("_late_ms") < 0).alias("future"),
        F.max("_late_ms").cast("long").alias("max_lateness_ms"),
    )


def player_totals(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """events, rings, best_score and last_log_time per player (and `by` columns)."""
    return df.groupBy(*(by or []), "playerId").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("ringsCollected").cast("long").alias("rings"),
        F.max("currentScore").alias("best_score"),
        F.max("log_time").alias("last_log_time"),
    )


def merge_player_totals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one batch of per-player totals (from `player_totals`) into the running totals."""
    cols = ["events", "rings", "best_score", "last_log_time"]
    b = batch.select("playerId", *[F.col(c).alias(f"b_{c}") for c in cols])
    j = current.join(b, "playerId", "full_outer")

    def add(a, c):
        return F.when(F.col(a).isNull(), F.col(c)).when(F.col(c).isNull(), F.col(a)).otherwise(F.col(a) + F.col(c))

    return j.select(
        "playerId",
        add("events", "b_events").cast("long").alias("events"),
        add("rings", "b_rings").cast("long").alias("rings"),
        F.greatest("best_score", "b_best_score").alias("best_score"),
        F.greatest("last_log_time", "b_last_log_time").alias("last_log_time"),
    )


def peak_concurrent(sessions: DataFrame, slice_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per UTC day with a player online: the most players online at one instant, and the first such instant.

    A player is online from session_start to session_end, both included.  The
    number online changes where sessions start and end; it is summed up within
    slices of time in parallel, and one row per slice carries it on.
    """
    start, end, day = F.unix_micros("session_start"), F.unix_micros("session_end"), 86_400 * times.MICROS_PER_SECOND
    point = "array<struct<at: long, change: long, counts: boolean>>"
    # The number online is largest where a session starts, or at a midnight that a session runs across.
    midnights = F.when(F.floor(start / day) < F.floor(end / day), F.sequence(F.floor(start / day) + 1, F.floor(end / day)))
    points = F.concat(
        F.array(F.struct(start, F.lit(1), F.lit(True)), F.struct(end + 1, F.lit(-1), F.lit(False))).cast(point),
        F.coalesce(F.transform(midnights, lambda d: F.struct(d * day, F.lit(0), F.lit(True))).cast(point), F.array().cast(point)))
    changes = sessions.select(F.inline(points)).groupBy("at").agg(F.sum("change").alias("change"), F.max("counts").alias("counts"))
    online = ordered.running_sum(changes, [], ["at"], F.col("change"), "online", F.floor(F.col("at") / (slice_seconds * times.MICROS_PER_SECOND)))
    best = online.where("counts").groupBy(F.date_from_unix_date(F.floor(F.col("at") / day).cast("int")).alias("day")).agg(
        F.max(F.struct("online", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("day", F.col("best.online").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))
