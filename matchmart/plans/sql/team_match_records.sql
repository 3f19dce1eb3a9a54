-- Two rows per mart match, one per team.
SELECT id_match, 'home' AS side, home_team AS team, home_result AS goals_for, away_result AS goals_against,
       CASE result WHEN 'home' THEN 'W' WHEN 'away' THEN 'L' WHEN 'draw' THEN 'D' END AS outcome
FROM mart_match_wide
UNION ALL
SELECT id_match, 'away', away_team, away_result, home_result,
       CASE result WHEN 'home' THEN 'L' WHEN 'away' THEN 'W' WHEN 'draw' THEN 'D' END
FROM mart_match_wide
