WITH records AS (${file_records})
SELECT
    file_path, id AS stat_id, game_id AS match_id, team_id, line.team.full_name AS team_name,
    concat_ws(' ', line.player.first_name, line.player.last_name) AS player,
    pts, reb, ast, blk
FROM (${record_fields}) AS line
WHERE kind = 'stats'
