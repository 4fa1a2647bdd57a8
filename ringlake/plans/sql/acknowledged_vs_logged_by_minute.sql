WITH a AS (SELECT started_ms // 60000 AS m, count(*) AS n FROM deliveries WHERE status = 202 GROUP BY 1),
l AS (SELECT epoch_ms(log_time) // 60000 AS m, count(*) AS n FROM event_log GROUP BY 1)
SELECT to_timestamp(coalesce(a.m, l.m) * 60) AT TIME ZONE 'UTC' AS minute, coalesce(a.n, 0)::BIGINT AS acknowledged,
       coalesce(l.n, 0)::BIGINT AS logged, (coalesce(a.n, 0) - coalesce(l.n, 0))::BIGINT AS gap
FROM a FULL OUTER JOIN l ON a.m = l.m
