WITH kept_lines AS (${stat_dedup})
SELECT
    season, status, match_id, team_id, box.team_name, points AS game_points,
    box.* EXCLUDE (match_id, team_id, team_name)
FROM (${target_scores}) AS scores
JOIN (${box_scores}) AS box USING (match_id, team_id)
