-- Mart fact rows with a result other than home, away or draw.
SELECT id_match, result FROM mart_fct_match WHERE result NOT IN ('home', 'away', 'draw')
