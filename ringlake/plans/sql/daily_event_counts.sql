SELECT DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day,
       "eventType", count(*)::BIGINT AS events
FROM ({valid_events}) GROUP BY ALL
