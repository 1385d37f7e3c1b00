SELECT id AS game_id, min(fetched_at) AS final_at
FROM games
WHERE status = 'Final'
GROUP BY id
