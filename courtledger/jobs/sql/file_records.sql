SELECT *, (modified_at, file_path, record_number) AS version
FROM (
    SELECT
        file_path,
        modified_at,
        kind,
        unnest(objects) AS record,
        generate_subscripts(objects, 1) AS record_number
    FROM (
        SELECT *, [item FOR item IN elements IF json_type(item) = 'OBJECT'] AS objects
        FROM (${json_files})
        WHERE kind IS NOT NULL
    )
)
