WITH leads AS (
    SELECT metric, min(player) AS player
    FROM (${tied_leaders})
    GROUP BY match_id, team_id, metric
)
SELECT
    player,
    count(*) FILTER (metric = 'pts') AS scoring,
    count(*) FILTER (metric = 'reb') AS rebounding,
    count(*) FILTER (metric = 'ast') AS assists,
    count(*) FILTER (metric = 'blk') AS blocks,
    count(*) AS total
FROM leads
WHERE player <> ''
GROUP BY player
