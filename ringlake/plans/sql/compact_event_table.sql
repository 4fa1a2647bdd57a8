SELECT "playerId", "timestamp", "gameTitle", "character", "zone", "ringsCollected", "currentScore", "eventType"
FROM game_events
