-- Mart city dimension: distinct city names, numbered by code point order.
SELECT row_number() OVER (ORDER BY city_name) AS id_city, city_name
FROM (SELECT DISTINCT city_name FROM mart_dims_input WHERE city_name IS NOT NULL AND city_name <> '') AS c
