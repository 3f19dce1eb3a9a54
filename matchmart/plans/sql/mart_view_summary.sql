-- Matches, distinct edition years and distinct teams of the mart view.
SELECT (SELECT COUNT(*) FROM mart_match_wide) AS total_matches,
       (SELECT COUNT(DISTINCT edition_year) FROM mart_match_wide) AS n_edition_years,
       (SELECT COUNT(DISTINCT t) FROM (SELECT home_team AS t FROM mart_match_wide UNION ALL SELECT away_team FROM mart_match_wide) AS x) AS n_teams
