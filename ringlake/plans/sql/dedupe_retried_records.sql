SELECT "key", "value", "partition", "offset", log_time AT TIME ZONE 'UTC' AS log_time FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY "partition", "offset") AS rn FROM event_log)
WHERE rn = 1
