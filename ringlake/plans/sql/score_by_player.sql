SELECT "playerId", sum("currentScore")::BIGINT AS total_score FROM game_events GROUP BY "playerId"
