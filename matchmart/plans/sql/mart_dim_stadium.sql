-- Mart stadium dimension.
SELECT id_stadium, stadium_name, id_city FROM mart_stadium_pairs
