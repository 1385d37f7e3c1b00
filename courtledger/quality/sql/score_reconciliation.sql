SELECT
    match_id, team_id, team_name, game_points, total_pts,
    game_points - total_pts AS gap, line_count
FROM (${detailed_results})
WHERE status = 'Final' AND (game_points = total_pts) IS NOT TRUE
