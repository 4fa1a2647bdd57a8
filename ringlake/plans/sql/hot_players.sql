WITH n AS (SELECT count(*) AS total FROM event_log)
SELECT decode("key") AS player, count(*)::BIGINT AS records, count(*) / any_value(n.total) AS share
FROM event_log, n WHERE "key" IS NOT NULL GROUP BY "key" HAVING count(*) >= 0.01 * any_value(n.total)
