-- Distinct text values holding a character typical of mis-decoded text.
SELECT DISTINCT * FROM (
SELECT 'merged_matches' AS table_name, 'home_team' AS column_name, "home_team" AS value FROM merged_matches WHERE regexp_matches("home_team", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'away_team' AS column_name, "away_team" AS value FROM merged_matches WHERE regexp_matches("away_team", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'home_result' AS column_name, "home_result" AS value FROM merged_matches WHERE regexp_matches("home_result", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'away_result' AS column_name, "away_result" AS value FROM merged_matches WHERE regexp_matches("away_result", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'result' AS column_name, "result" AS value FROM merged_matches WHERE regexp_matches("result", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'date' AS column_name, "date" AS value FROM merged_matches WHERE regexp_matches("date", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'round' AS column_name, "round" AS value FROM merged_matches WHERE regexp_matches("round", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'city' AS column_name, "city" AS value FROM merged_matches WHERE regexp_matches("city", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'stadium' AS column_name, "stadium" AS value FROM merged_matches WHERE regexp_matches("stadium", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'merged_matches' AS table_name, 'edition' AS column_name, "edition" AS value FROM merged_matches WHERE regexp_matches("edition", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'edition' AS column_name, "edition" AS value FROM history_rows WHERE regexp_matches("edition", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'round' AS column_name, "round" AS value FROM history_rows WHERE regexp_matches("round", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'score' AS column_name, "score" AS value FROM history_rows WHERE regexp_matches("score", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'team1' AS column_name, "team1" AS value FROM history_rows WHERE regexp_matches("team1", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'team2' AS column_name, "team2" AS value FROM history_rows WHERE regexp_matches("team2", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'url' AS column_name, "url" AS value FROM history_rows WHERE regexp_matches("url", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'history_rows' AS table_name, 'venue' AS column_name, "venue" AS value FROM history_rows WHERE regexp_matches("venue", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'edition' AS column_name, "edition" AS value FROM detail_rows WHERE regexp_matches("edition", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'datetime' AS column_name, "datetime" AS value FROM detail_rows WHERE regexp_matches("datetime", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'stage' AS column_name, "stage" AS value FROM detail_rows WHERE regexp_matches("stage", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'stadium' AS column_name, "stadium" AS value FROM detail_rows WHERE regexp_matches("stadium", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'city' AS column_name, "city" AS value FROM detail_rows WHERE regexp_matches("city", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'home_team_name' AS column_name, "home_team_name" AS value FROM detail_rows WHERE regexp_matches("home_team_name", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'away_team_name' AS column_name, "away_team_name" AS value FROM detail_rows WHERE regexp_matches("away_team_name", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'win_conditions' AS column_name, "win_conditions" AS value FROM detail_rows WHERE regexp_matches("win_conditions", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'referee' AS column_name, "referee" AS value FROM detail_rows WHERE regexp_matches("referee", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'assistant_1' AS column_name, "assistant_1" AS value FROM detail_rows WHERE regexp_matches("assistant_1", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'assistant_2' AS column_name, "assistant_2" AS value FROM detail_rows WHERE regexp_matches("assistant_2", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'home_team_initials' AS column_name, "home_team_initials" AS value FROM detail_rows WHERE regexp_matches("home_team_initials", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'detail_rows' AS table_name, 'away_team_initials' AS column_name, "away_team_initials" AS value FROM detail_rows WHERE regexp_matches("away_team_initials", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'bracket_flat' AS table_name, 'edition' AS column_name, "edition" AS value FROM bracket_flat WHERE regexp_matches("edition", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'bracket_flat' AS table_name, 'round' AS column_name, "round" AS value FROM bracket_flat WHERE regexp_matches("round", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'bracket_flat' AS table_name, 'team1' AS column_name, "team1" AS value FROM bracket_flat WHERE regexp_matches("team1", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'bracket_flat' AS table_name, 'team2' AS column_name, "team2" AS value FROM bracket_flat WHERE regexp_matches("team2", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'bracket_flat' AS table_name, 'ground' AS column_name, "ground" AS value FROM bracket_flat WHERE regexp_matches("ground", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'edition' AS column_name, "edition" AS value FROM fixture_flat WHERE regexp_matches("edition", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'round' AS column_name, "round" AS value FROM fixture_flat WHERE regexp_matches("round", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'time' AS column_name, "time" AS value FROM fixture_flat WHERE regexp_matches("time", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'team1' AS column_name, "team1" AS value FROM fixture_flat WHERE regexp_matches("team1", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'team2' AS column_name, "team2" AS value FROM fixture_flat WHERE regexp_matches("team2", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'group' AS column_name, "group" AS value FROM fixture_flat WHERE regexp_matches("group", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
UNION ALL
SELECT 'fixture_flat' AS table_name, 'ground' AS column_name, "ground" AS value FROM fixture_flat WHERE regexp_matches("ground", '[ÃÂ�ðÐ¿¡¢¤¦§¨©ª«¬®¯]')
) AS hits
