WITH final_sides AS (
    SELECT DISTINCT team_id, match_id AS game_id, season
    FROM (${target_scores})
    WHERE status = 'Final' AND team_id IS NOT NULL
)
SELECT *, (row_number() OVER (PARTITION BY team_id ORDER BY game_id) + 4) // 5 AS batch
FROM final_sides
ANTI JOIN player_stats USING (team_id, game_id)
