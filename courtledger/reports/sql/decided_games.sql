SELECT *
FROM (${current_games})
WHERE status = 'Final'
    AND game_date IS NOT NULL
    AND home_team_id <> visitor_team_id
    AND home_team_score <> visitor_team_score
