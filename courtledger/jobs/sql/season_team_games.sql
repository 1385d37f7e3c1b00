WITH resolved AS (SELECT DISTINCT team_id, team_name FROM (${team_lookup}))
SELECT team_id, team_name, id AS game_id, home_team_score, visitor_team_score
FROM resolved
JOIN (${current_games}) ON team_id IN (home_team_id, visitor_team_id)
WHERE season = 2023
