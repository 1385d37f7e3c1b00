SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM (
    SELECT
        team_name, match_id, game_points,
        quantile_cont(game_points, 0.25) OVER team AS q1,
        quantile_cont(game_points, 0.5) OVER team AS median,
        quantile_cont(game_points, 0.75) OVER team AS q3
    FROM (${match_box})
    WHERE game_points IS NOT NULL
    WINDOW team AS (PARTITION BY team_name)
)
