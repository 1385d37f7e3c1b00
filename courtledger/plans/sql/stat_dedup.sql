SELECT game_id AS match_id, team_id, player, team_name, pts, reb, ast, blk
FROM (${named_stats})
WHERE team_name IN (SELECT team_name FROM target_teams)
QUALIFY row_number() OVER (
    PARTITION BY game_id, team_id, player ORDER BY fetched_at DESC, id DESC
) = 1
