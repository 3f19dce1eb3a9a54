-- Mart edition dimension: distinct (year, host) editions numbered by year then host.
SELECT row_number() OVER (ORDER BY year NULLS LAST, edition_name NULLS LAST) AS id_edition, edition_name, year
FROM (
    SELECT DISTINCT year, edition_name FROM (
        SELECT year, replace(regexp_extract(edition, '-(.+)$', 1), '_', ' ') AS edition_name
        FROM history_rows WHERE year < 2014 AND NOT starts_with(round, 'PRELIMINARY') AND edition IS NOT NULL
        UNION ALL
        SELECT TRY_CAST(substr(edition, 1, 4) AS INTEGER), replace(regexp_extract(edition, '-(.+)$', 1), '_', ' ') FROM detail_rows
        UNION ALL
        SELECT TRY_CAST(substr(edition, 1, 4) AS INTEGER), replace(regexp_extract(edition, '-(.+)$', 1), '_', ' ') FROM bracket_flat
        UNION ALL
        SELECT TRY_CAST(substr(edition, 1, 4) AS INTEGER), replace(regexp_extract(edition, '-(.+)$', 1), '_', ' ') FROM fixture_flat
    ) AS e
) AS d
