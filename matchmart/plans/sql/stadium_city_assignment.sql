-- Per stadium and city named by its rows: matches, and whether it is the assigned city.
SELECT r.stadium AS stadium_name, r.city AS city_name, COUNT(*) AS n_matches,
       COALESCE(r.city = max(c.city_name), FALSE) AS is_assigned
FROM etl_rows AS r
LEFT JOIN etl_stadium_dim AS s ON s.stadium_name = r.stadium
LEFT JOIN etl_city_dim AS c ON c.id_city = s.id_city
GROUP BY r.stadium, r.city
