-- Bracket documents as canonical rows: ids resolved within each document, kick-off in UTC.
SELECT
    home_team, away_team, home_result, away_result,
    CASE WHEN home_result > away_result THEN home_team WHEN home_result < away_result THEN away_team ELSE 'draw' END AS result,
    TRY_CAST(regexp_extract(trim(date_text), '^(.*?)(Z|[+-][0-9]{2}:?[0-9]{2})?$', 1) AS TIMESTAMP)
        - to_minutes(CAST(CASE WHEN offset_text = '' THEN 0
                               ELSE (CASE WHEN starts_with(offset_text, '-') THEN -1 ELSE 1 END)
                                    * (CAST(substr(offset_text, 2, 2) AS INTEGER) * 60 + CAST(substr(offset_text, 4, 2) AS INTEGER))
                          END AS BIGINT)) AS date,
    round, city, stadium, edition
FROM (
    SELECT
        list_filter(d.teams, lambda t: t.id = m.home_team)[1].name AS home_team,
        list_filter(d.teams, lambda t: t.id = m.away_team)[1].name AS away_team,
        m.home_result,
        m.away_result,
        m.date AS date_text,
        replace(regexp_extract(trim(m.date), '([+-][0-9]{2}:?[0-9]{2})$', 1), ':', '') AS offset_text,
        COALESCE(e.value.name, e.key) AS round,
        list_filter(d.stadiums, lambda s: s.id = m.stadium)[1].city AS city,
        list_filter(d.stadiums, lambda s: s.id = m.stadium)[1].name AS stadium,
        d.edition
    FROM bracket_docs AS d,
         unnest(list_concat(map_entries(d.groups), map_entries(d.knockout))) AS u(e),
         unnest(e.value.matches) AS v(m)
) AS flat
