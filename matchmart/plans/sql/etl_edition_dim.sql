-- Etl edition dimension: distinct editions, numbered by code point order.
SELECT row_number() OVER (ORDER BY edition) AS id_edition, edition AS edition_name
FROM (SELECT DISTINCT edition FROM etl_rows) AS editions
