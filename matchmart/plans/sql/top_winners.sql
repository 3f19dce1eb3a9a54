-- The ten teams with most wins.
SELECT result AS winning_team, COUNT(*) AS wins FROM etl_match_final WHERE result <> 'draw'
GROUP BY result ORDER BY wins DESC, winning_team LIMIT 10
