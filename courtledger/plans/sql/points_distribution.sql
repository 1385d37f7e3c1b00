SELECT
    team_name, count(*) AS games, q1, median, q3,
    min(game_points) FILTER (game_points BETWEEN low_fence AND high_fence) AS whisker_low,
    max(game_points) FILTER (game_points BETWEEN low_fence AND high_fence) AS whisker_high,
    count(*) FILTER (game_points NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM (${points_with_fences})
GROUP BY team_name, q1, median, q3
