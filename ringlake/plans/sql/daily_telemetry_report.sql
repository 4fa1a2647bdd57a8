WITH t AS (SELECT 'total_events' AS section, 1 AS position, NULL::VARCHAR AS label,
                  count(*)::BIGINT AS metric FROM game_events),
g AS (
  SELECT 'events_by_type' AS section, "eventType" AS label, count(*)::BIGINT AS metric FROM game_events GROUP BY 2
  UNION ALL SELECT 'top_players', "playerId", sum("currentScore")::BIGINT FROM game_events GROUP BY 2
  UNION ALL SELECT 'events_per_zone', "zone", count(*)::BIGINT FROM game_events GROUP BY 2
  UNION ALL SELECT 'rings_by_character', "character", sum("ringsCollected")::BIGINT FROM game_events GROUP BY 2),
r AS (SELECT section, row_number() OVER (PARTITION BY section ORDER BY metric DESC NULLS LAST,
                                         label ASC NULLS LAST) AS position, label, metric FROM g)
SELECT section, position::INTEGER AS position, label, metric FROM t
UNION ALL
SELECT section, position::INTEGER, label, metric FROM r WHERE section <> 'top_players' OR position <= 10
