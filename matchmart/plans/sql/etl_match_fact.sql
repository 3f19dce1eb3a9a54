-- Etl match fact: one row per etl row, numbered in line order, keyed to the dimensions.
SELECT
    row_number() OVER (ORDER BY r.line_no) AS id_match,
    r.date, r.round, r.home_result, r.away_result, r.result,
    h.id_team AS id_home_team, a.id_team AS id_away_team, s.id_stadium, e.id_edition
FROM etl_rows AS r
LEFT JOIN etl_team_dim AS h ON h.team_name = r.home_team
LEFT JOIN etl_team_dim AS a ON a.team_name = r.away_team
LEFT JOIN etl_stadium_dim AS s ON s.stadium_name = r.stadium
LEFT JOIN etl_edition_dim AS e ON e.edition_name = r.edition
