-- Staged matches with outcome and the four dimension keys.
SELECT m.*,
       CASE WHEN m.home_result > m.away_result THEN 'home' WHEN m.home_result < m.away_result THEN 'away' ELSE 'draw' END AS result,
       h.id_team AS id_home_team, a.id_team AS id_away_team, s.id_stadium, e.id_edition
FROM mart_staged_matches AS m
LEFT JOIN mart_dim_team AS h ON h.team_name = m.home_team
LEFT JOIN mart_dim_team AS a ON a.team_name = m.away_team
LEFT JOIN mart_stadium_pairs AS s ON s.stadium_name = m.stadium_name AND s.city_name IS NOT DISTINCT FROM m.city_name
LEFT JOIN mart_dim_edition AS e ON e.year = m.edition_year AND e.edition_name = m.edition_name
