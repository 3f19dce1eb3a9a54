-- Mart dimension members that nothing uses.
SELECT 'team' AS kind, id_team AS id, team_name AS name FROM mart_dim_team
WHERE id_team NOT IN (SELECT id_home_team FROM mart_fct_match WHERE id_home_team IS NOT NULL)
  AND id_team NOT IN (SELECT id_away_team FROM mart_fct_match WHERE id_away_team IS NOT NULL)
UNION ALL
SELECT 'stadium', id_stadium, stadium_name FROM mart_dim_stadium
WHERE id_stadium NOT IN (SELECT id_stadium FROM mart_fct_match WHERE id_stadium IS NOT NULL)
UNION ALL
SELECT 'edition', id_edition, edition_name FROM mart_dim_edition
WHERE id_edition NOT IN (SELECT id_edition FROM mart_fct_match WHERE id_edition IS NOT NULL)
UNION ALL
SELECT 'city', id_city, city_name FROM mart_dim_city
WHERE id_city NOT IN (SELECT id_city FROM mart_dim_stadium WHERE id_city IS NOT NULL)
