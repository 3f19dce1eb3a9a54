-- Raw team names pooled over every feed, with their number of appearances.
SELECT team_name, COUNT(*) AS occurrences FROM (
    SELECT team1 AS team_name FROM history_rows UNION ALL SELECT team2 FROM history_rows
    UNION ALL SELECT team1 FROM bracket_flat UNION ALL SELECT team2 FROM bracket_flat
    UNION ALL SELECT team1 FROM fixture_flat UNION ALL SELECT team2 FROM fixture_flat
    UNION ALL SELECT home_team_name FROM detail_rows UNION ALL SELECT away_team_name FROM detail_rows
    UNION ALL SELECT t.name FROM (SELECT unnest(teams) AS t FROM bracket_docs) AS b
    UNION ALL SELECT m.team1 FROM (SELECT unnest(matches) AS m FROM fixture_docs) AS f1
    UNION ALL SELECT m.team2 FROM (SELECT unnest(matches) AS m FROM fixture_docs) AS f2
) AS pooled
WHERE team_name IS NOT NULL
GROUP BY team_name
