-- Per edition text, matches and goals of the etl view against the mart fact.
SELECT COALESCE(e.edition, m.edition) AS edition,
       COALESCE(e.etl_matches, 0) AS etl_matches, COALESCE(m.mart_matches, 0) AS mart_matches,
       COALESCE(e.etl_goals, 0) AS etl_goals, COALESCE(m.mart_goals, 0) AS mart_goals
FROM (
    SELECT edition, COUNT(*) AS etl_matches, CAST(COALESCE(SUM(home_result + away_result), 0) AS BIGINT) AS etl_goals
    FROM etl_match_final GROUP BY edition
) AS e
FULL OUTER JOIN (
    SELECT CAST(d.year AS VARCHAR) || '-' || replace(d.edition_name, ' ', '_') AS edition, COUNT(*) AS mart_matches,
           CAST(COALESCE(SUM(f.home_result + f.away_result), 0) AS BIGINT) AS mart_goals
    FROM mart_fct_match AS f JOIN mart_dim_edition AS d ON d.id_edition = f.id_edition
    GROUP BY 1
) AS m ON e.edition IS NOT DISTINCT FROM m.edition
