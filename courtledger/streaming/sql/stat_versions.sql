SELECT DISTINCT id AS stat_id, game_id, team_id, player_id, pts, reb, ast, blk
FROM player_stats
