-- Mart fact rows whose stadium does not lead to a known city.
SELECT f.id_match, f.id_stadium, CASE WHEN s.id_stadium IS NULL THEN 'stadium' ELSE 'city' END AS broken_at
FROM mart_fct_match AS f
LEFT JOIN mart_dim_stadium AS s ON s.id_stadium = f.id_stadium
LEFT JOIN mart_dim_city AS c ON c.id_city = s.id_city
WHERE s.id_stadium IS NULL OR c.id_city IS NULL
