-- The ten most frequent scorelines.
SELECT CAST(home_result AS VARCHAR) || '-' || CAST(away_result AS VARCHAR) AS score, COUNT(*) AS occurrences
FROM etl_match_final GROUP BY 1 ORDER BY occurrences DESC, score LIMIT 10
