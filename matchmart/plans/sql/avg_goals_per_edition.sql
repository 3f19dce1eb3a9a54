-- Average goals per match per edition, two places, halves up, in integer arithmetic.
SELECT edition,
       CAST((SUM(home_result + away_result) * 200 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_goals_per_match
FROM etl_match_final GROUP BY edition
