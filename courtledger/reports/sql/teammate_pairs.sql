WITH scored AS (SELECT * FROM (${player_games}) WHERE pts IS NOT NULL)
SELECT
    season,
    team_id,
    (row_number() OVER (
        PARTITION BY season, team_id ORDER BY sum(a.pts + b.pts) DESC, a.player_id, b.player_id
    ))::INTEGER AS place,
    a.player_id AS player_a,
    b.player_id AS player_b,
    count(*) AS games,
    sum(a.pts + b.pts)::BIGINT AS combined_pts
FROM scored AS a
JOIN scored AS b USING (season, team_id, game_id)
WHERE a.player_id < b.player_id
GROUP BY season, team_id, a.player_id, b.player_id
QUALIFY place <= 3
