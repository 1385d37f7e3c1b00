-- Expects JSON objects as records.record, with their kind and version.
WITH deliveries AS (SELECT *, version AS fetched_at FROM (${record_fields})),
games AS (SELECT * FROM deliveries WHERE kind = 'games'),
player_stats AS (SELECT * FROM deliveries WHERE kind = 'stats')
FROM (${match_box})
