-- Matches and percentage (two places, halves up) per result value.
SELECT result, COUNT(*) AS nb_matches,
       CAST((COUNT(*) * 20000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS pct
FROM etl_match_final, (SELECT COUNT(*) AS total FROM etl_match_final) AS t
GROUP BY result, t.total
