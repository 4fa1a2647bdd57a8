SELECT count(*)::BIGINT AS total_events FROM game_events
