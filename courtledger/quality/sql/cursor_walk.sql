WITH last_pages AS (
    SELECT *, count(*) OVER one_call AS page_count, sum(len(data)) OVER one_call AS record_count
    FROM (${visited_pages})
    WINDOW one_call AS (PARTITION BY request_id)
    QUALIFY len(cursors_seen) = page_count - 1
)
SELECT
    request_id,
    CASE
        WHEN response_id IS NULL THEN 'missing_page'
        WHEN NOT is_valid THEN 'malformed'
        WHEN NOT has_meta THEN 'no_meta'
        WHEN next_cursor IS NULL THEN 'complete'
        WHEN list_contains(cursors_seen, next_cursor) THEN 'loop'
        ELSE 'missing_page'
    END AS ending,
    coalesce(page_count, 0) AS pages,
    coalesce(record_count, 0)::BIGINT AS records,
    CASE ending
        WHEN 'missing_page' THEN next_cursor
        WHEN 'malformed' THEN page_cursor
    END AS resume_cursor
FROM api_requests
LEFT JOIN last_pages USING (request_id)
