WITH asked AS (
    SELECT request_id, team_id, unnest(game_ids) AS game_id
    FROM api_requests
    WHERE endpoint = 'stats'
),
records AS (SELECT request_id, unnest(data) AS record FROM (${envelopes}))
SELECT
    asked.team_id,
    game_id,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT id) AS stat_records
FROM asked
LEFT JOIN (${record_fields}) USING (request_id, game_id)
WHERE game_id IS NOT NULL
GROUP BY asked.team_id, game_id
