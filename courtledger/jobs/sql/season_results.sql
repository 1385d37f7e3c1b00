WITH selection AS (${season_team_games}),
selected_games AS (SELECT * FROM games WHERE id IN (SELECT game_id FROM selection)),
selected_stats AS (SELECT * FROM player_stats SEMI JOIN selection USING (game_id, team_id))
FROM (
    WITH games AS (FROM selected_games), player_stats AS (FROM selected_stats)
    FROM (${match_box})
)
