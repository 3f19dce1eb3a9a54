-- Matches per city (the stadium's first city).
SELECT city, COUNT(*) AS nb_matches FROM etl_match_final GROUP BY city
