WITH panels AS (
    SELECT
        'team_means' AS panel,
        team_name AS label,
        ['avg_points', 'avg_reb', 'avg_ast', 'avg_blk'] AS measures,
        [avg_points, avg_reb, avg_ast, avg_blk] AS amounts
    FROM (${team_means})
    UNION ALL
    SELECT 'top_scorers', best_scorer, ['games'], [games]
    FROM (${top_scorers})
    UNION ALL
    SELECT
        'points_distribution',
        team_name,
        ['q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'n_outliers'],
        [q1, median, q3, whisker_low, whisker_high, n_outliers]
    FROM (${points_distribution})
    UNION ALL
    SELECT
        'top_impact',
        player,
        ['scoring', 'rebounding', 'assists', 'blocks', 'total'],
        [scoring, rebounding, assists, blocks, total]
    FROM (${top_impact})
)
SELECT panel, label, unnest(measures) AS measure, unnest(amounts) AS amount
FROM panels
