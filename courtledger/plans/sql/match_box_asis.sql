WITH latest_lines AS (
    SELECT game_id AS match_id, team_id, player, team_name, pts, reb, ast, blk
    FROM (${named_stats})
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player ORDER BY fetched_at DESC, id DESC
    ) = 1
),
kept_lines AS (
    SELECT * FROM latest_lines WHERE team_name IN (SELECT team_name FROM target_teams)
),
scores AS (
    SELECT id AS match_id, home_team_score AS game_points
    FROM games
    WHERE home_team.full_name IN (SELECT team_name FROM target_teams)
    UNION ALL
    SELECT id, visitor_team_score
    FROM games
    WHERE visitor_team.name IN (SELECT team_name FROM target_teams)
)
SELECT
    match_id, team_id, team_name, game_points,
    box.* EXCLUDE (match_id, team_id, team_name, line_count)
FROM scores
JOIN (${box_scores}) AS box USING (match_id)
