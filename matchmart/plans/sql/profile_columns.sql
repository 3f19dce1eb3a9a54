-- Type, row count and NULL count of every column of the raw flat feeds.
SELECT 'merged_matches' AS table_name, 'line_no' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("line_no") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'home_team' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_team") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'away_team' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_team") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'home_result' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_result") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'away_result' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_result") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'result' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("result") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'date' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("date") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'round' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("round") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'city' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("city") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'stadium' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("stadium") AS null_count FROM merged_matches
UNION ALL
SELECT 'merged_matches' AS table_name, 'edition' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("edition") AS null_count FROM merged_matches
UNION ALL
SELECT 'history_rows' AS table_name, 'edition' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("edition") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'round' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("round") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'score' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("score") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'team1' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team1") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'team2' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team2") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'url' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("url") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'venue' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("venue") AS null_count FROM history_rows
UNION ALL
SELECT 'history_rows' AS table_name, 'year' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("year") AS null_count FROM history_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'edition' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("edition") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'year' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("year") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'datetime' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("datetime") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'stage' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("stage") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'stadium' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("stadium") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'city' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("city") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'home_team_name' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_team_name") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'home_team_goals' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_team_goals") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'away_team_goals' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_team_goals") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'away_team_name' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_team_name") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'win_conditions' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("win_conditions") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'attendance' AS column_name, 'double' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("attendance") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'half_time_home_goals' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("half_time_home_goals") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'half_time_away_goals' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("half_time_away_goals") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'referee' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("referee") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'assistant_1' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("assistant_1") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'assistant_2' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("assistant_2") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'round_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("round_id") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'match_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("match_id") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'home_team_initials' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_team_initials") AS null_count FROM detail_rows
UNION ALL
SELECT 'detail_rows' AS table_name, 'away_team_initials' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_team_initials") AS null_count FROM detail_rows
UNION ALL
SELECT 'bracket_flat' AS table_name, 'edition' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("edition") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'round' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("round") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("date") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'team1' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team1") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'team2' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team2") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'ground' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("ground") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'home_result' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_result") AS null_count FROM bracket_flat
UNION ALL
SELECT 'bracket_flat' AS table_name, 'away_result' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_result") AS null_count FROM bracket_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'edition' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("edition") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'round' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("round") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("date") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'time' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("time") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'team1' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team1") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'team2' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("team2") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'group' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("group") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'ground' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("ground") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'home_result' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("home_result") AS null_count FROM fixture_flat
UNION ALL
SELECT 'fixture_flat' AS table_name, 'away_result' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT("away_result") AS null_count FROM fixture_flat
