-- Etl matches whose result contradicts the scores.
SELECT id_match, home_team, away_team, home_result, away_result, result, expected_result
FROM (SELECT *, CASE WHEN home_result > away_result THEN home_team WHEN home_result < away_result THEN away_team ELSE 'draw' END AS expected_result
      FROM etl_match_final) AS v
WHERE result IS NULL OR result <> expected_result
