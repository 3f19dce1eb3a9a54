-- The fifteen teams with most goals over both roles.
SELECT team, CAST(COALESCE(SUM(goals_for), 0) AS BIGINT) AS goals FROM team_match_records
GROUP BY team ORDER BY goals DESC, team LIMIT 15
