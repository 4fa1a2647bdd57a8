SELECT "playerId", count(*)::BIGINT AS characters, list("character" ORDER BY "character") AS character_list
FROM (SELECT DISTINCT "playerId", "character" FROM game_events WHERE "character" IS NOT NULL)
GROUP BY "playerId" HAVING count(*) >= 2
