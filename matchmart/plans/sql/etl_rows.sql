-- Etl rows of the merged match file: typed goals and dates, placeholders, qualifiers and
-- unscored games dropped, missing names filled, unknown stadiums scoped by edition.
-- Reads view merged_matches.
WITH typed AS (
    SELECT
        line_no,
        home_team,
        away_team,
        TRY_CAST(regexp_extract(home_result, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) AS home_result,
        TRY_CAST(regexp_extract(away_result, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) AS away_result,
        result,
        COALESCE(TRY_CAST(date AS TIMESTAMP), TRY_CAST(substr(edition, 1, 4) || '-01-01' AS TIMESTAMP)) AS date,
        round,
        city,
        stadium,
        edition
    FROM merged_matches
),
filtered AS (
    SELECT * FROM typed
    WHERE NOT COALESCE(regexp_matches(home_team, '^[A-H][1-4]$|^[A-H]$|^[0-9]+$|^WINNER|^LOSER'), FALSE)
      AND NOT COALESCE(regexp_matches(away_team, '^[A-H][1-4]$|^[A-H]$|^[0-9]+$|^WINNER|^LOSER'), FALSE)
      AND NOT COALESCE(contains(lower(round), 'qualification'), FALSE)
      AND home_result IS NOT NULL AND away_result IS NOT NULL
)
SELECT
    line_no,
    COALESCE(home_team, 'UNKNOWN') AS home_team,
    COALESCE(away_team, 'UNKNOWN') AS away_team,
    home_result,
    away_result,
    result,
    date,
    round,
    COALESCE(city, 'UNKNOWN') AS city,
    CASE WHEN stadium IS NULL OR stadium = 'UNKNOWN' THEN 'UNKNOWN_' || COALESCE(edition, 'UNKNOWN') ELSE stadium END AS stadium,
    COALESCE(edition, 'UNKNOWN') AS edition
FROM filtered
