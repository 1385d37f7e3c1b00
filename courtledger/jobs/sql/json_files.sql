-- Each JSON file with its top-level pages and its flattened elements; both null if it is invalid.
WITH documents AS (
    SELECT
        file_path,
        modified_at,
        body,
        nullif(regexp_extract(file_path, '_(games|stats)\.json\z', 1), '') AS kind,
        CASE WHEN json_valid(body) THEN json(body) END AS document
    FROM landing_files
    WHERE ends_with(file_path, '.json')
        AND NOT starts_with(split_part(file_path, '/', -1), 'transformed_')
),
paged AS (
    SELECT
        * EXCLUDE (document),
        CASE
            WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN document IS NOT NULL THEN [document]
        END AS pages
    FROM documents
)
SELECT
    *,
    flatten([
        if(json_type(page) = 'ARRAY', json_extract(page, '$[*]'), [page]) FOR page IN pages
    ]) AS elements
FROM paged
