SELECT
    season,
    player_id,
    count(*) AS games,
    avg(pts) AS avg_pts,
    rank() OVER (PARTITION BY season ORDER BY avg(pts) DESC) AS place,
    (rank() OVER (PARTITION BY season ORDER BY avg(pts)) - 1)
        / count(*) OVER (PARTITION BY season) AS share_below
FROM (${player_games})
WHERE season IS NOT NULL AND pts IS NOT NULL
GROUP BY season, player_id
