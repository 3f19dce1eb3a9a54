-- Home wins per team of the mart view.
SELECT home_team AS team_name, COUNT(*) AS wins FROM mart_match_wide WHERE result = 'home' GROUP BY home_team
