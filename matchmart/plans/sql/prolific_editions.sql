-- The ten editions with most goals, goals per match and chart label.
SELECT edition_year, edition_name, total_goals, n_matches,
       CASE WHEN n_matches > 0 THEN round_even(total_goals / n_matches * 100, 0) / 100 END AS goals_per_match,
       CAST(edition_year AS VARCHAR) || chr(10) || edition_name AS label
FROM (
    SELECT edition_year, edition_name, CAST(COALESCE(SUM(total_goals), 0) AS BIGINT) AS total_goals, COUNT(total_goals) AS n_matches
    FROM mart_match_wide GROUP BY edition_year, edition_name
) AS t
ORDER BY total_goals DESC, edition_year, edition_name LIMIT 10
