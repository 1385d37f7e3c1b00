SELECT kind, record, (response_id, place) AS version
FROM (
    SELECT
        endpoint AS kind,
        response_id,
        unnest(data) AS record,
        generate_subscripts(data, 1) AS place
    FROM (${visited_pages})
    JOIN api_requests USING (request_id)
)
WHERE json_type(record) = 'OBJECT'
