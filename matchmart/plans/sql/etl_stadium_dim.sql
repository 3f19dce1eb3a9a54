-- Etl stadium dimension: distinct stadiums numbered by name, each with the city of its first row.
SELECT row_number() OVER (ORDER BY s.stadium) AS id_stadium, s.stadium AS stadium_name, c.id_city
FROM (SELECT stadium, arg_min(city, line_no) AS city FROM etl_rows GROUP BY stadium) AS s
LEFT JOIN etl_city_dim AS c ON c.city_name = s.city
