SELECT team_name, match_id, game_points, if(game_points < low_fence, 'low', 'high') AS direction
FROM (${points_with_fences})
WHERE game_points NOT BETWEEN low_fence AND high_fence
