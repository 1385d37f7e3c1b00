WITH early_games AS (
    SELECT * FROM games WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
early_stats AS (
    SELECT * FROM player_stats WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT * EXCLUDE (status, line_count)
FROM (
    WITH games AS (FROM early_games), player_stats AS (FROM early_stats)
    FROM (${detailed_results})
)
