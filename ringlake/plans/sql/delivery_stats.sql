SELECT round_id,
       count(status)::BIGINT AS sent,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS failed,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 202)::BIGINT AS unexpected,
       (max(finished_ms) - min(started_ms))::BIGINT AS elapsed_ms,
       CASE WHEN max(finished_ms) - min(started_ms) > 0
            THEN round(count(status)::DECIMAL(38,6) * 1000 / (max(finished_ms) - min(started_ms)))::BIGINT END AS rps
FROM deliveries GROUP BY round_id
