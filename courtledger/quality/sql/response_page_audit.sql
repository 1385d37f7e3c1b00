SELECT
    response_id,
    request_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT is_valid THEN 'malformed'
        WHEN data IS NULL THEN 'no_data'
        WHEN NOT has_meta THEN 'no_meta'
        ELSE 'ok'
    END AS verdict,
    len(data) AS records,
    next_cursor
FROM (${envelopes})
