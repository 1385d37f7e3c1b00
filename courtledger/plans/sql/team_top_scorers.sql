SELECT
    season,
    team_id,
    (row_number() OVER (
        PARTITION BY season, team_id ORDER BY count(*) DESC, best_scorer
    ))::INTEGER AS place,
    best_scorer,
    count(*) AS games
FROM (${detailed_results})
WHERE best_scorer <> ''
GROUP BY season, team_id, best_scorer
QUALIFY place <= 5
