-- Goals, scored matches and goals per match per edition year.
SELECT edition_year, CAST(COALESCE(SUM(total_goals), 0) AS BIGINT) AS goals, COUNT(total_goals) AS n_matches,
       CASE WHEN COUNT(total_goals) > 0 THEN COALESCE(SUM(total_goals), 0) / COUNT(total_goals) END AS goals_per_match
FROM mart_match_wide GROUP BY edition_year
