WITH amounts AS (
    SELECT * FROM (${player_games}) UNPIVOT (amount FOR metric IN (pts, reb, ast, blk))
)
SELECT
    season,
    league,
    metric,
    (row_number() OVER (
        PARTITION BY season, league, metric ORDER BY sum(amount) DESC, player_id
    ))::INTEGER AS place,
    player_id,
    sum(amount)::BIGINT AS total,
    count(*) AS games
FROM amounts
JOIN teams ON teams.id = team_id
WHERE season IS NOT NULL AND league IS NOT NULL
GROUP BY season, league, metric, player_id
QUALIFY place <= 10
