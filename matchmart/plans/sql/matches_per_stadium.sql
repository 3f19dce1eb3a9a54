-- The ten stadiums with most matches, with their city.
SELECT s.stadium_name, c.city_name, COUNT(*) AS nb_matches
FROM etl_match_fact AS f
JOIN etl_stadium_dim AS s ON s.id_stadium = f.id_stadium
LEFT JOIN etl_city_dim AS c ON c.id_city = s.id_city
GROUP BY s.stadium_name, c.city_name
ORDER BY nb_matches DESC, s.stadium_name, c.city_name LIMIT 10
