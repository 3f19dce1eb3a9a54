-- Mart stadiums: one row per distinct (stadium, city) pair, with the city's key.
SELECT row_number() OVER (ORDER BY p.stadium_name, p.city_name NULLS LAST) AS id_stadium, p.stadium_name, c.id_city, p.city_name
FROM (SELECT DISTINCT stadium_name, city_name FROM mart_dims_input WHERE stadium_name IS NOT NULL AND stadium_name <> '') AS p
LEFT JOIN mart_dim_city AS c ON c.city_name = p.city_name
