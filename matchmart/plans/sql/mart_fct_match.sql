-- Mart match fact, numbered by edition year, date, teams, round and stadium.
SELECT
    row_number() OVER (
        ORDER BY edition_year NULLS LAST, match_date NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
                 round NULLS LAST, id_stadium NULLS LAST, home_result NULLS LAST, away_result NULLS LAST,
                 id_home_team NULLS LAST, id_away_team NULLS LAST, id_edition NULLS LAST
    ) AS id_match,
    match_date AS date, round, home_result, away_result, result, id_home_team, id_away_team, id_stadium, id_edition
FROM mart_keyed
