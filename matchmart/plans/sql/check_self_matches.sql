-- Etl matches of a team against itself.
SELECT id_match, id_home_team, id_away_team FROM etl_match_fact WHERE id_home_team = id_away_team
