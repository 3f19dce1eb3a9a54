-- Average goals per match over all etl matches.
SELECT AVG(home_result + away_result) AS avg_goals FROM etl_match_final
