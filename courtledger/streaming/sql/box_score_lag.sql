SELECT
    game_id,
    team_id,
    final_at,
    min(fetched_at) AS first_line_at,
    max(fetched_at) AS last_line_at,
    floor((epoch_us(first_line_at) - epoch_us(final_at)) / 1000000)::BIGINT AS lag_seconds
FROM player_stats
JOIN (${first_finals}) USING (game_id)
GROUP BY game_id, team_id, final_at
