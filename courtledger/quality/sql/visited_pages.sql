WITH RECURSIVE kept AS (
    SELECT *
    FROM (${envelopes})
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id, page_cursor ORDER BY response_id DESC) = 1
),
walk AS (
    SELECT *, []::VARCHAR[] AS cursors_seen
    FROM kept
    WHERE page_cursor IS NULL
    UNION ALL
    SELECT kept.*, list_append(walk.cursors_seen, kept.page_cursor)
    FROM walk
    JOIN kept ON kept.request_id = walk.request_id AND kept.page_cursor = walk.next_cursor
    WHERE NOT list_contains(walk.cursors_seen, kept.page_cursor)
)
FROM walk
