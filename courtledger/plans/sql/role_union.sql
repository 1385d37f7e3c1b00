SELECT match_id, side, team_name, team_id, points
FROM (${target_scores})
