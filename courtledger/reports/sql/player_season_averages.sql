SELECT
    player_id,
    season,
    count(*) AS games_listed,
    count(*) FILTER (list_count([pts, reb, ast, blk]) > 0) AS games_played,
    count(DISTINCT team_id) AS team_count,
    avg(pts) AS avg_pts,
    avg(reb) AS avg_reb,
    avg(ast) AS avg_ast,
    avg(blk) AS avg_blk
FROM (${player_games})
WHERE season IS NOT NULL
GROUP BY player_id, season
