WITH fields AS (
    SELECT kind, file_path, record_number, field.key AS field_path, field.type, field.value
    FROM (${file_records}), json_each(record) AS field
),
both_levels AS (
    SELECT * EXCLUDE (value) FROM fields
    UNION
    SELECT kind, file_path, record_number, field_path || '.' || child.key, child.type
    FROM (FROM fields WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT
    kind,
    field_path,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT (file_path, record_number)) AS records,
    count(DISTINCT file_path) AS files
FROM both_levels
GROUP BY ALL
