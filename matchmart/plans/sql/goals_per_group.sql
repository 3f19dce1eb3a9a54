-- Goals per group of the 2022 group stage.
SELECT round, CAST(COALESCE(SUM(total_goals), 0) AS BIGINT) AS total_goals FROM mart_match_wide
WHERE edition_year = 2022 AND starts_with(round, 'Group') GROUP BY round
