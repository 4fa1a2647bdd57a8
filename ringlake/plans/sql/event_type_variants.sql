WITH per AS (
  SELECT "eventType", count(*)::BIGINT AS events,
         lower(trim(regexp_replace("eventType", '[\s\x{00A0}]+', ' ', 'g'))) AS normalised
  FROM game_events WHERE "eventType" IS NOT NULL GROUP BY "eventType"),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY normalised) AS n,
         row_number() OVER (PARTITION BY normalised ORDER BY events DESC, "eventType") AS r
  FROM per)
SELECT a.normalised, a."eventType" AS spelling, a.events, c."eventType" AS canonical
FROM ranked a JOIN ranked c ON a.normalised = c.normalised AND c.r = 1
WHERE a.n >= 2
