-- Etl matches with a negative score or a date before 1900.
SELECT id_match, home_result, away_result, date,
       CASE WHEN home_result < 0 OR away_result < 0 THEN 'negative_score' ELSE 'early_date' END AS problem
FROM etl_match_fact
WHERE home_result < 0 OR away_result < 0 OR date < TIMESTAMP '1900-01-01 00:00:00'
