WITH kept_lines AS (${stat_dedup})
SELECT * EXCLUDE (line_count)
FROM (${box_scores})
