SELECT "playerId", count(*)::BIGINT AS events, sum("ringsCollected")::BIGINT AS rings,
       max("currentScore") AS best_score, min(event_time) AT TIME ZONE 'UTC' AS first_seen, max(event_time) AT TIME ZONE 'UTC' AS last_seen,
       count(DISTINCT "character")::BIGINT AS characters, count(DISTINCT "zone")::BIGINT AS zones
FROM (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
  FROM game_events)
GROUP BY "playerId"
