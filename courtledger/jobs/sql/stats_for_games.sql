SELECT id AS stat_id, game_id AS match_id, team_id, pts, reb, ast, blk
FROM player_stats
SEMI JOIN (${season_team_games}) USING (game_id, team_id)
