SELECT "eventType", count(*)::BIGINT AS event_count
FROM game_events GROUP BY "eventType"
ORDER BY event_count DESC, "eventType" ASC NULLS LAST
