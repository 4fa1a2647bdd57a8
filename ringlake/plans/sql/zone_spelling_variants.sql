WITH per AS (
  SELECT "zone", count(*)::BIGINT AS events,
         lower(trim(regexp_replace("zone", '[\s\x{00A0}]+', ' ', 'g'))) AS normalised
  FROM game_events WHERE "zone" IS NOT NULL GROUP BY "zone"),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY normalised) AS n,
         row_number() OVER (PARTITION BY normalised ORDER BY events DESC, "zone") AS r
  FROM per)
SELECT a.normalised, a."zone" AS spelling, a.events, c."zone" AS canonical
FROM ranked a JOIN ranked c ON a.normalised = c.normalised AND c.r = 1
WHERE a.n >= 2
