WITH counted AS (
    SELECT *, len([item FOR item IN elements IF json_type(item) = 'OBJECT']) AS records
    FROM (${json_files})
    WHERE kind IS NOT NULL
)
SELECT
    file_path,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN elements IS NULL THEN 'malformed'
        WHEN len(elements) > records THEN 'stray_elements'
        WHEN len(elements) = 0 THEN 'no_records'
    END AS reason,
    records,
    len(elements) - records AS strays
FROM counted
WHERE reason IS NOT NULL
