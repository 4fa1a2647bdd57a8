SELECT * FROM (
  SELECT row_number() OVER (ORDER BY best_score DESC, "playerId" ASC NULLS LAST)::INTEGER AS rank,
         "playerId", best_score
  FROM (SELECT "playerId", max("currentScore") AS best_score FROM game_events GROUP BY "playerId")
  WHERE best_score IS NOT NULL
) WHERE rank <= 10 ORDER BY rank
