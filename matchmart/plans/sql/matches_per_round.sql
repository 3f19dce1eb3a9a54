-- Matches per round, case and accents ignored, under the greatest spelling.
SELECT max(round) AS round, COUNT(*) AS nb_matches FROM etl_match_final GROUP BY lower(strip_accents(round))
