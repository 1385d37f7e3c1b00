SELECT
    team_name,
    round_even(sum(game_points) * 10 / count(game_points), 0) / 10 AS avg_points,
    round_even(sum(total_reb) * 10 / count(total_reb), 0) / 10 AS avg_reb,
    round_even(sum(total_ast) * 10 / count(total_ast), 0) / 10 AS avg_ast,
    round_even(sum(total_blk) * 10 / count(total_blk), 0) / 10 AS avg_blk
FROM (${match_box})
GROUP BY team_name
