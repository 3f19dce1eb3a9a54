-- Group tables of the 2022 group stage: results, goals, points and position per edition and group.
SELECT *, row_number() OVER (PARTITION BY edition_name, group_name ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS position
FROM (
    SELECT edition_name, group_name, team, played, W, D, L, goals_for, goals_against, goals_for - goals_against AS goal_diff, 3 * W + D AS points
    FROM (
        SELECT edition_name, round AS group_name, team, COUNT(*) AS played,
               COUNT(*) FILTER (WHERE o = 'W') AS W, COUNT(*) FILTER (WHERE o = 'D') AS D, COUNT(*) FILTER (WHERE o = 'L') AS L,
               CAST(COALESCE(SUM(gf), 0) AS BIGINT) AS goals_for, CAST(COALESCE(SUM(ga), 0) AS BIGINT) AS goals_against
        FROM (
            SELECT edition_name, round, home_team AS team, home_result AS gf, away_result AS ga,
                   CASE result WHEN 'home' THEN 'W' WHEN 'away' THEN 'L' ELSE 'D' END AS o
            FROM mart_match_wide WHERE edition_year = 2022 AND starts_with(round, 'Group')
            UNION ALL
            SELECT edition_name, round, away_team, away_result, home_result,
                   CASE result WHEN 'away' THEN 'W' WHEN 'home' THEN 'L' ELSE 'D' END
            FROM mart_match_wide WHERE edition_year = 2022 AND starts_with(round, 'Group')
        ) AS sides
        GROUP BY edition_name, round, team
    ) AS t
) AS g
