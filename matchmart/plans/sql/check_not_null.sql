-- Mart fact rows missing a key or a date.
SELECT * FROM mart_fct_match
WHERE id_home_team IS NULL OR id_away_team IS NULL OR id_stadium IS NULL OR id_edition IS NULL OR date IS NULL
