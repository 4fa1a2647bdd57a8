SELECT to_timestamp(epoch_ms(log_time) // 1000) AT TIME ZONE 'UTC' AS second, count(*)::BIGINT AS records,
       sum(coalesce(octet_length("value"), 0))::BIGINT AS bytes
FROM event_log GROUP BY 1
