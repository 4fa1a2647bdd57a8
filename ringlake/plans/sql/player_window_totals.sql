SELECT "playerId",
       to_timestamp((epoch_us(event_time) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp((epoch_us(event_time) // 86400000000 + 1) * 86400) AT TIME ZONE 'UTC' AS window_end,
       count(*)::BIGINT AS events, sum("ringsCollected")::BIGINT AS rings
FROM ({valid_events}) GROUP BY ALL
