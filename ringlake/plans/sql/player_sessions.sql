WITH t AS (
  SELECT "playerId", event_time, "ringsCollected",
         lag(event_time) OVER (PARTITION BY "playerId" ORDER BY event_time) AS prev
  FROM ({valid_events})),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY "playerId" ORDER BY event_time
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM t)
SELECT "playerId", min(event_time) AT TIME ZONE 'UTC' AS session_start, max(event_time) AT TIME ZONE 'UTC' AS session_end,
       count(*)::BIGINT AS events, sum("ringsCollected")::BIGINT AS rings
FROM s GROUP BY "playerId", session_no
