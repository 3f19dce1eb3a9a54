-- Result distribution with shares under 2 percent folded into one Autres row.
SELECT result, nb_matches, CAST(pct AS DOUBLE) AS pct
FROM (
    SELECT result, COUNT(*) AS nb_matches,
           CAST((COUNT(*) * 20000 + t.total) // (2 * t.total) AS DECIMAL(20, 2)) / 100 AS pct
    FROM etl_match_final, (SELECT COUNT(*) AS total FROM etl_match_final) AS t
    GROUP BY result, t.total
) AS dist
WHERE pct >= 2
UNION ALL
SELECT 'Autres', CAST(SUM(nb_matches) AS BIGINT), CAST(SUM(pct) AS DOUBLE)
FROM (
    SELECT COUNT(*) AS nb_matches,
           CAST((COUNT(*) * 20000 + t.total) // (2 * t.total) AS DECIMAL(20, 2)) / 100 AS pct
    FROM etl_match_final, (SELECT COUNT(*) AS total FROM etl_match_final) AS t
    GROUP BY result, t.total
) AS dist
WHERE pct < 2
HAVING COUNT(*) > 0
