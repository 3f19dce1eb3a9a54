-- Etl analytic view: fact rows with team names, the stadium's city and the edition.
SELECT f.id_match, h.team_name AS home_team, a.team_name AS away_team, f.home_result, f.away_result,
       f.result, f.date, f.round, c.city_name AS city, e.edition_name AS edition
FROM etl_match_fact AS f
JOIN etl_team_dim AS h ON h.id_team = f.id_home_team
JOIN etl_team_dim AS a ON a.id_team = f.id_away_team
JOIN etl_edition_dim AS e ON e.id_edition = f.id_edition
LEFT JOIN etl_stadium_dim AS s ON s.id_stadium = f.id_stadium
LEFT JOIN etl_city_dim AS c ON c.id_city = s.id_city
