-- Mart analytic view: fact rows whose team, stadium, city and edition keys all resolve.
SELECT f.id_match, f.date, f.round, h.team_name AS home_team, a.team_name AS away_team, f.home_result, f.away_result,
       f.result, s.stadium_name, c.city_name, e.year AS edition_year, e.edition_name,
       f.home_result + f.away_result AS total_goals
FROM mart_fct_match AS f
JOIN mart_dim_team AS h ON h.id_team = f.id_home_team
JOIN mart_dim_team AS a ON a.id_team = f.id_away_team
JOIN mart_dim_stadium AS s ON s.id_stadium = f.id_stadium
JOIN mart_dim_city AS c ON c.id_city = s.id_city
JOIN mart_dim_edition AS e ON e.id_edition = f.id_edition
