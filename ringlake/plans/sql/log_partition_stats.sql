SELECT "partition", count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "key")::BIGINT AS keys, count(*) FILTER (WHERE "key" IS NULL)::BIGINT AS null_keys,
       min(log_time) AT TIME ZONE 'UTC' AS first_log_time, max(log_time) AT TIME ZONE 'UTC' AS last_log_time
FROM event_log GROUP BY "partition"
