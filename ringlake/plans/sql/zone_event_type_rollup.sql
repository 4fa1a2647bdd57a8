SELECT CASE grouping("zone", "eventType") WHEN 0 THEN 'zone_type' WHEN 1 THEN 'zone' ELSE 'total' END AS level,
       "zone", "eventType", count(*)::BIGINT AS events
FROM game_events GROUP BY ROLLUP ("zone", "eventType")
