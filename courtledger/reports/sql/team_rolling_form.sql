SELECT
    team_id,
    game_id,
    count(*) OVER last_ten AS games,
    count(*) FILTER (won) OVER last_ten AS wins,
    avg(points_for) OVER last_ten AS avg_points,
    avg(reb) OVER last_ten AS avg_reb,
    avg(ast) OVER last_ten AS avg_ast,
    avg(blk) OVER last_ten AS avg_blk
FROM (${team_games})
LEFT JOIN (${team_totals}) USING (game_id, team_id)
WINDOW last_ten AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS 9 PRECEDING)
