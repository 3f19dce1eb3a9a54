-- Bracket documents in the flat seed layout, ids resolved within each document.
SELECT
    d.edition,
    COALESCE(e.value.name, e.key) AS round,
    TRY_CAST(substr(trim(m.date), 1, 10) AS DATE) AS date,
    list_filter(d.teams, lambda t: t.id = m.home_team)[1].name AS team1,
    list_filter(d.teams, lambda t: t.id = m.away_team)[1].name AS team2,
    list_filter(d.stadiums, lambda s: s.id = m.stadium)[1].name || ', ' || list_filter(d.stadiums, lambda s: s.id = m.stadium)[1].city AS ground,
    m.home_result,
    m.away_result
FROM bracket_docs AS d,
     unnest(list_concat(map_entries(d.groups), map_entries(d.knockout))) AS u(e),
     unnest(e.value.matches) AS v(m)
