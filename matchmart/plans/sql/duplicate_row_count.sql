-- Rows beyond the first of each set of equal rows, per raw flat feed.
SELECT 'merged_matches' AS table_name, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM merged_matches GROUP BY "line_no", "home_team", "away_team", "home_result", "away_result", "result", "date", "round", "city", "stadium", "edition") AS g
UNION ALL
SELECT 'history_rows' AS table_name, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM history_rows GROUP BY "edition", "round", "score", "team1", "team2", "url", "venue", "year") AS g
UNION ALL
SELECT 'detail_rows' AS table_name, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM detail_rows GROUP BY "edition", "year", "datetime", "stage", "stadium", "city", "home_team_name", "home_team_goals", "away_team_goals", "away_team_name", "win_conditions", "attendance", "half_time_home_goals", "half_time_away_goals", "referee", "assistant_1", "assistant_2", "round_id", "match_id", "home_team_initials", "away_team_initials") AS g
UNION ALL
SELECT 'bracket_flat' AS table_name, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM bracket_flat GROUP BY "edition", "round", "date", "team1", "team2", "ground", "home_result", "away_result") AS g
UNION ALL
SELECT 'fixture_flat' AS table_name, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS n FROM fixture_flat GROUP BY "edition", "round", "date", "time", "team1", "team2", "group", "ground", "home_result", "away_result") AS g
