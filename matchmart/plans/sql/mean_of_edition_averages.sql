-- Unweighted mean of the per-year goals per match.
SELECT AVG(r) AS avg_of_averages FROM (
    SELECT CASE WHEN COUNT(total_goals) > 0 THEN COALESCE(SUM(total_goals), 0) / COUNT(total_goals) END AS r
    FROM mart_match_wide GROUP BY edition_year
) AS t
