SELECT drain_id, count(*)::BIGINT AS events, sum(strlen(line) + 1)::BIGINT AS bytes,
       round(sum(strlen(line) + 1)::DECIMAL(38,0) / 1024, 1)::DOUBLE AS kb
FROM archive_lines GROUP BY drain_id
