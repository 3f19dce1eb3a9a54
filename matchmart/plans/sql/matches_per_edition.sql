-- Matches per edition of the etl view.
SELECT edition, COUNT(*) AS nb_matches FROM etl_match_final GROUP BY edition
