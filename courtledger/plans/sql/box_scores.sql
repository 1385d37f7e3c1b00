-- Expects the kept stat lines as kept_lines.
SELECT
    match_id, team_id, team_name,
    sum(pts)::BIGINT AS total_pts,
    sum(reb)::BIGINT AS total_reb,
    sum(ast)::BIGINT AS total_ast,
    sum(blk)::BIGINT AS total_blk,
    min(player) FILTER (pts = max_pts) AS best_scorer,
    min(player) FILTER (reb = max_reb) AS best_rebounder,
    min(player) FILTER (ast = max_ast) AS best_assist,
    min(player) FILTER (blk = max_blk) AS best_blocker,
    count(*) AS line_count
FROM (${team_maxima})
GROUP BY match_id, team_id, team_name
