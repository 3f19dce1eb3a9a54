-- Etl city dimension: distinct cities, numbered by code point order.
SELECT row_number() OVER (ORDER BY city) AS id_city, city AS city_name
FROM (SELECT DISTINCT city FROM etl_rows) AS cities
