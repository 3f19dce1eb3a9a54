-- The ten matches with most goals, earliest line first on ties.
SELECT id_match, home_team, away_team, edition, date, home_result, away_result, home_result + away_result AS total_goals
FROM etl_match_final ORDER BY total_goals DESC, id_match LIMIT 10
