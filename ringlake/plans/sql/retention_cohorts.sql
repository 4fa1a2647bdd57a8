WITH active AS (
  SELECT DISTINCT "playerId", DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day
  FROM ({valid_events})),
first AS (SELECT "playerId", min(day) AS cohort_day FROM active GROUP BY "playerId"),
sizes AS (SELECT cohort_day, count(*)::BIGINT AS cohort_size FROM first GROUP BY cohort_day)
SELECT f.cohort_day, (a.day - f.cohort_day)::INTEGER AS day_offset, count(*)::BIGINT AS players, s.cohort_size
FROM active a JOIN first f USING ("playerId") JOIN sizes s USING (cohort_day)
GROUP BY f.cohort_day, a.day - f.cohort_day, s.cohort_size
