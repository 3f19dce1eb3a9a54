-- Matches per edition in the city numbered first.
SELECT edition, city, COUNT(*) AS nb_matches FROM etl_match_final
WHERE city = (SELECT city_name FROM etl_city_dim WHERE id_city = 1) GROUP BY edition, city
