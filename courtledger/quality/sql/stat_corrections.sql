SELECT
    id AS stat_id,
    fetched_at,
    metric,
    game_id,
    lag(fetched_at) OVER history AS previous_at,
    lag(new_value) OVER history AS old_value,
    new_value
FROM (SELECT DISTINCT id, fetched_at, game_id, pts, reb, ast, blk FROM player_stats)
UNPIVOT INCLUDE NULLS (new_value FOR metric IN (pts, reb, ast, blk))
WINDOW history AS (PARTITION BY id, metric ORDER BY fetched_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
