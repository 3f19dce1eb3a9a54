-- Typed canonical rows of the merged match file.
SELECT
    line_no, home_team, away_team,
    TRY_CAST(regexp_extract(home_result, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) AS home_result,
    TRY_CAST(regexp_extract(away_result, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) AS away_result,
    result,
    COALESCE(TRY_CAST(date AS TIMESTAMP), TRY_CAST(substr(edition, 1, 4) || '-01-01' AS TIMESTAMP)) AS date,
    round, city, stadium, edition
FROM merged_matches
