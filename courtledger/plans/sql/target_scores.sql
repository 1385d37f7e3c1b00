WITH current_games AS (${current_games})
SELECT *
FROM (
    SELECT
        id AS match_id, season, status, 'home' AS side, home_team.full_name AS team_name,
        home_team_id AS team_id, home_team_score AS points
    FROM current_games
    UNION ALL
    SELECT
        id, season, status, 'visitor', visitor_team.full_name, visitor_team_id, visitor_team_score
    FROM current_games
)
WHERE team_name IN (SELECT team_name FROM target_teams)
