-- The final of each edition with its winner (none after a draw).
SELECT edition_year, edition_name, date, home_team, away_team, home_result, away_result,
       CASE result WHEN 'home' THEN home_team WHEN 'away' THEN away_team END AS winner
FROM mart_match_wide
WHERE round = 'Final'
