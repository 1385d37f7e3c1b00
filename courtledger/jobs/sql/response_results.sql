WITH records AS (${response_records})
FROM (${record_results})
