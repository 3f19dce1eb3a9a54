-- Mart editions from 1998 without 64 matches, and editions with more than one Final.
SELECT 'match_count' AS rule, f.id_edition, COUNT(*) AS n
FROM mart_fct_match AS f JOIN mart_dim_edition AS e ON e.id_edition = f.id_edition
WHERE e.year >= 1998 GROUP BY f.id_edition HAVING COUNT(*) <> 64
UNION ALL
SELECT 'final_count', id_edition, COUNT(*) FROM mart_fct_match WHERE round = 'Final'
GROUP BY id_edition HAVING COUNT(*) <> 1
