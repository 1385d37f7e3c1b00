WITH records AS (${file_records})
FROM (${record_results})
