-- Etl team dimension: distinct names of both roles, numbered by code point order.
SELECT row_number() OVER (ORDER BY name) AS id_team, name AS team_name
FROM (SELECT home_team AS name FROM etl_rows UNION SELECT away_team FROM etl_rows) AS teams
