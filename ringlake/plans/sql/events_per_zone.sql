SELECT "zone", count(*)::BIGINT AS event_count
FROM game_events GROUP BY "zone"
ORDER BY event_count DESC, "zone" ASC NULLS LAST
