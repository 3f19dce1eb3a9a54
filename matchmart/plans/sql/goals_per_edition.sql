-- Goals per edition of the etl view.
SELECT edition, CAST(SUM(home_result + away_result) AS BIGINT) AS total_goals FROM etl_match_final GROUP BY edition
