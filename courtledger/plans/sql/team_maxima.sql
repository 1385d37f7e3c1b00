-- Expects the kept stat lines as kept_lines.
SELECT
    *,
    max(pts) OVER team_game AS max_pts,
    max(reb) OVER team_game AS max_reb,
    max(ast) OVER team_game AS max_ast,
    max(blk) OVER team_game AS max_blk
FROM kept_lines
WINDOW team_game AS (PARTITION BY match_id, team_id)
