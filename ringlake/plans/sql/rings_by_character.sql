SELECT "character", sum("ringsCollected")::BIGINT AS total_rings
FROM game_events GROUP BY "character"
ORDER BY total_rings DESC NULLS LAST, "character" ASC NULLS LAST
