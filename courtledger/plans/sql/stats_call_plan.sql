SELECT team_id, batch, count(*) AS games, string_agg(game_id, ',' ORDER BY game_id) AS game_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY team_id ORDER BY game_id) + 4) // 5 AS batch
    FROM (${season_team_games})
)
GROUP BY team_id, batch
