SELECT
    id AS game_id, status, home_team_id, visitor_team_id, home_team_score, visitor_team_score,
    fetched_at AS as_of, final_at AS first_final_at
FROM (${current_games})
LEFT JOIN (${first_finals}) AS finals ON finals.game_id = id
