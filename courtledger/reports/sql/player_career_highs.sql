SELECT
    player_id, game_id, metric, game_date, amount,
    max(amount) OVER (
        PARTITION BY player_id, metric ORDER BY game_date, game_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best
FROM (${player_games}) UNPIVOT (amount FOR metric IN (pts, reb, ast, blk))
WHERE game_date IS NOT NULL
QUALIFY amount > previous_best
