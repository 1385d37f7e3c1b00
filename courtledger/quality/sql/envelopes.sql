SELECT
    * EXCLUDE (document),
    coalesce(json_type(document) = 'OBJECT', false) AS is_valid,
    coalesce(json_type(document, '$.meta') = 'OBJECT', false) AS has_meta,
    if(json_type(document, '$.data') = 'ARRAY', json_extract(document, '$.data[*]'), NULL) AS data,
    json_extract_string(document, '$.meta.next_cursor') AS next_cursor
FROM (
    SELECT
        * EXCLUDE (body),
        CASE WHEN http_status = 200 AND json_valid(body) THEN json(body) END AS document
    FROM api_responses
)
