-- Wins, draws, losses and win rate of the ten teams with most wins.
SELECT team, W, D, L, W + D + L AS played, round_even(CAST(W AS DOUBLE) / (W + D + L) * 100 * 10, 0) / 10 AS win_rate
FROM (
    SELECT team, COUNT(*) FILTER (WHERE outcome = 'W') AS W, COUNT(*) FILTER (WHERE outcome = 'D') AS D,
           COUNT(*) FILTER (WHERE outcome = 'L') AS L
    FROM team_match_records GROUP BY team
) AS t
ORDER BY W DESC, team LIMIT 10
