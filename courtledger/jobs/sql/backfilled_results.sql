SELECT * EXCLUDE (status, line_count) FROM (${detailed_results}) WHERE season = 2023
UNION ALL
SELECT * FROM (${published_results}) WHERE season <> 2023
