SELECT * EXCLUDE (season, status, line_count)
FROM (${detailed_results})
