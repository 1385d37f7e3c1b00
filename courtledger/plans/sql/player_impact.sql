SELECT
    player,
    count(*) FILTER (category = 'best_scorer') AS scoring,
    count(*) FILTER (category = 'best_rebounder') AS rebounding,
    count(*) FILTER (category = 'best_assist') AS assists,
    count(*) FILTER (category = 'best_blocker') AS blocks,
    count(*) AS total
FROM (${match_box})
UNPIVOT (player FOR category IN (best_scorer, best_rebounder, best_assist, best_blocker))
WHERE player <> ''
GROUP BY player
