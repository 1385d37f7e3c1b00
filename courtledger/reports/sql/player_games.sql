SELECT player_id, game_id, line.game.game_date, line.game.season, team_id, pts, reb, ast, blk
FROM player_stats AS line
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at DESC, id DESC) = 1
