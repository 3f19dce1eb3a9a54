-- Detailed feed as canonical rows: trimmed names, repeats dropped, names folded and aliased.
SELECT
    COALESCE(home_alias.name, c.home_team) AS home_team,
    COALESCE(away_alias.name, c.away_team) AS away_team,
    c.home_result,
    c.away_result,
    CASE WHEN c.home_result > c.away_result THEN COALESCE(home_alias.name, c.home_team)
         WHEN c.home_result < c.away_result THEN COALESCE(away_alias.name, c.away_team)
         ELSE 'draw' END AS result,
    c.date,
    c.round,
    COALESCE(city_alias.name, c.city) AS city,
    c.stadium,
    c.edition
FROM (
    SELECT
        trim(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(trim(replace(replace(replace(replace(replace(home_team_name, 'rn">', ''), 'rn&quot;&gt;', ''), 'rn&quot;', ''), 'rn&gt;', ''), 'rn>', '')), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'Ð', 'D'), 'þ', 'th'), 'Þ', 'Th'), 'ħ', 'h'), 'Ħ', 'H'), 'ı', 'i'))) AS home_team,
        trim(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(trim(replace(replace(replace(replace(replace(away_team_name, 'rn">', ''), 'rn&quot;&gt;', ''), 'rn&quot;', ''), 'rn&gt;', ''), 'rn>', '')), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'Ð', 'D'), 'þ', 'th'), 'Þ', 'Th'), 'ħ', 'h'), 'Ħ', 'H'), 'ı', 'i'))) AS away_team,
        home_team_goals AS home_result,
        away_team_goals AS away_result,
        try_strptime(trim(replace(datetime, chr(160), ' ')), '%d %b %Y - %H:%M') AS date,
        CASE WHEN starts_with(trim(stage), 'Group ') THEN 'group_stage'
             ELSE COALESCE(CASE trim(stage)
                WHEN 'GROUP_STAGE' THEN 'group_stage'
                WHEN 'FIRST' THEN 'group_stage'
                WHEN 'FINAL_ROUND' THEN 'group_stage'
                WHEN '1/8_FINAL' THEN 'round_of_16'
                WHEN '1/4_FINAL' THEN 'quarter_final'
                WHEN '1/2_FINAL' THEN 'semi_final'
                WHEN '_FINAL' THEN 'final'
                WHEN 'PLACES_3&4' THEN 'third_place'
                WHEN 'PRELIMINARY-Europe' THEN 'qualification'
                WHEN 'PRELIMINARY-N/C.America' THEN 'qualification'
                WHEN 'PRELIMINARY-N.E.' THEN 'qualification'
                WHEN 'PRELIMINARY-Eur./N.E.' THEN 'qualification'
                WHEN 'PRELIMINARY-S.America' THEN 'qualification'
                WHEN 'PRELIMINARY-Eu./Afr.' THEN 'qualification'
                WHEN 'PRELIMINARY-Asia' THEN 'qualification'
                WHEN 'PRELIMINARY-Afr./As.' THEN 'qualification'
                WHEN 'PRELIMINARY-Euro/As.' THEN 'qualification'
                WHEN 'PRELIMINARY-E./Afr./As.' THEN 'qualification'
                WHEN 'PRELIMINARY-Af./As./O.' THEN 'qualification'
                WHEN 'PRELIMINARY-Africa' THEN 'qualification'
                WHEN 'PRELIMINARY-As./O.' THEN 'qualification'
                WHEN 'PRELIMINARY-O./As.' THEN 'qualification'
                WHEN 'PRELIMINARY-Oceania' THEN 'qualification'
                WHEN 'Round of 16' THEN 'round_of_16'
                WHEN 'Quarter-finals' THEN 'quarter_final'
                WHEN 'Semi-finals' THEN 'semi_final'
                WHEN 'Play-off for third place' THEN 'third_place'
                WHEN 'Final' THEN 'final'
                WHEN 'SEMIFINAL_STAGE' THEN 'semi_final'
                WHEN 'QUARTERFINAL_STAGE' THEN 'quarter_final'
             END, trim(stage)) END AS round,
        trim(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(trim(city), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'Ð', 'D'), 'þ', 'th'), 'Þ', 'Th'), 'ħ', 'h'), 'Ħ', 'H'), 'ı', 'i'))) AS city,
        stadium,
        edition
    FROM (
        SELECT DISTINCT edition, year, datetime, stage, stadium, trim(city) AS city, trim(home_team_name) AS home_team_name,
               home_team_goals, away_team_goals, trim(away_team_name) AS away_team_name, win_conditions, attendance,
               half_time_home_goals, half_time_away_goals, referee, assistant_1, assistant_2, round_id, match_id,
               home_team_initials, away_team_initials
        FROM detail_rows
    ) AS d
) AS c
LEFT JOIN (SELECT DISTINCT alias, name FROM name_aliases WHERE kind = 'team') AS home_alias ON home_alias.alias = c.home_team
LEFT JOIN (SELECT DISTINCT alias, name FROM name_aliases WHERE kind = 'team') AS away_alias ON away_alias.alias = c.away_team
LEFT JOIN (SELECT DISTINCT alias, name FROM name_aliases WHERE kind = 'city') AS city_alias ON city_alias.alias = c.city
