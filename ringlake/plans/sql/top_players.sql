SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_score DESC NULLS LAST, "playerId" ASC NULLS LAST)::INTEGER AS rank,
         "playerId", total_score
  FROM (SELECT "playerId", sum("currentScore")::BIGINT AS total_score FROM game_events GROUP BY "playerId")
) WHERE rank <= 10 ORDER BY rank
