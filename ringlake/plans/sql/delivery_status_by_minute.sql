SELECT to_timestamp((started_ms // 60000) * 60) AT TIME ZONE 'UTC' AS minute, status, count(*)::BIGINT AS requests,
       sum(finished_ms - started_ms)::BIGINT AS answered_ms
FROM deliveries GROUP BY ALL
