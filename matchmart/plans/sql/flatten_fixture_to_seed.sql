-- Match-list documents in the flat seed layout with time and group.
SELECT d.edition, m.round, TRY_CAST(m.date AS DATE) AS date, m.time, m.team1, m.team2, m."group", m.ground,
       m.score.ft[1] AS home_result, m.score.ft[2] AS away_result
FROM fixture_docs AS d, unnest(d.matches) AS u(m)
