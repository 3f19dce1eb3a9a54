-- The ten teams with the best 2022 group-stage goal difference.
SELECT team, CAST(COALESCE(SUM(gf), 0) - COALESCE(SUM(ga), 0) AS BIGINT) AS goal_diff FROM (
    SELECT home_team AS team, home_result AS gf, away_result AS ga FROM mart_match_wide
    WHERE edition_year = 2022 AND starts_with(round, 'Group')
    UNION ALL
    SELECT away_team, away_result, home_result FROM mart_match_wide
    WHERE edition_year = 2022 AND starts_with(round, 'Group')
) AS t
GROUP BY team ORDER BY goal_diff DESC, team LIMIT 10
