-- Team names colliding when case and accents are ignored.
SELECT max(team_name) AS team_name, COUNT(*) AS n FROM etl_team_dim
GROUP BY lower(strip_accents(team_name)) HAVING COUNT(*) > 1
