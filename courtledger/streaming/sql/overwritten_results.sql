WITH current_writes AS (
    SELECT file_path, modified_at, body
    FROM (${json_files})
    WHERE pages IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY [step FOR step IN split(file_path, '/') IF step NOT IN ('refetch', 'retry')]
        ORDER BY modified_at DESC, file_path DESC
    ) = 1
)
FROM (
    WITH landing_files AS (FROM current_writes)
    FROM (${landing_results})
)
