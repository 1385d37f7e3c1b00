SELECT
    grain,
    start::DATE AS period_start,
    count(*) AS deliveries,
    count(DISTINCT player_id) AS players,
    count(DISTINCT game_id) AS games
FROM player_stats AS line, LATERAL (VALUES
    ('month', date_trunc('month', line.game.game_date)),
    ('year', date_trunc('year', line.game.game_date)),
    ('all', NULL)
) AS period (grain, start)
WHERE line.game.game_date IS NOT NULL
GROUP BY ALL
