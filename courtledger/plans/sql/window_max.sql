WITH kept_lines AS (${stat_dedup})
SELECT * EXCLUDE (team_name)
FROM (${team_maxima})
