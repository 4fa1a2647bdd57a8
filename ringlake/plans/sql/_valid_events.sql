-- Rows of game_events whose timestamp is an ISO-8601 instant, with event_time.
SELECT * FROM (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
  FROM game_events
) WHERE event_time IS NOT NULL
