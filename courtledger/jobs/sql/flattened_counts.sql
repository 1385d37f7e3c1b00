SELECT
    file_path,
    pages IS NOT NULL AS is_valid,
    len(pages) AS elements_before,
    len(elements) AS elements_after
FROM (${json_files})
