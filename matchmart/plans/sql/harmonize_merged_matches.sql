-- The merged file with teams cleaned and aliased, rounds normalised and the winner recomputed.
SELECT
    m.line_no,
    COALESCE(home_alias.name, m.home_team) AS home_team,
    COALESCE(away_alias.name, m.away_team) AS away_team,
    m.home_result,
    m.away_result,
    CASE WHEN m.home_result > m.away_result THEN COALESCE(home_alias.name, m.home_team)
         WHEN m.home_result < m.away_result THEN COALESCE(away_alias.name, m.away_team)
         ELSE 'draw' END AS result,
    m.date,
    m.round,
    m.city,
    m.stadium,
    m.edition
FROM (
    SELECT
        line_no,
        trim(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(trim(replace(replace(replace(replace(replace(home_team, 'rn">', ''), 'rn&quot;&gt;', ''), 'rn&quot;', ''), 'rn&gt;', ''), 'rn>', '')), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'Ð', 'D'), 'þ', 'th'), 'Þ', 'Th'), 'ħ', 'h'), 'Ħ', 'H'), 'ı', 'i'))) AS home_team,
        trim(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(trim(replace(replace(replace(replace(replace(away_team, 'rn">', ''), 'rn&quot;&gt;', ''), 'rn&quot;', ''), 'rn&gt;', ''), 'rn>', '')), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'Ð', 'D'), 'þ', 'th'), 'Þ', 'Th'), 'ħ', 'h'), 'Ħ', 'H'), 'ı', 'i'))) AS away_team,
        home_result,
        away_result,
        date,
        CASE WHEN starts_with(trim(round), 'Group ') THEN 'group_stage'
             ELSE COALESCE(CASE trim(round)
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
             END, trim(round)) END AS round,
        city,
        stadium,
        edition
    FROM read_merged_matches
) AS m
LEFT JOIN (SELECT DISTINCT alias, name FROM name_aliases WHERE kind = 'team') AS home_alias ON home_alias.alias = m.home_team
LEFT JOIN (SELECT DISTINCT alias, name FROM name_aliases WHERE kind = 'team') AS away_alias ON away_alias.alias = m.away_team
