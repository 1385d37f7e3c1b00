WITH records AS (${file_records})
SELECT
    file_path, id AS game_id, game_date, season, status,
    home_team_id, home_team.full_name AS home_team_name,
    visitor_team_id, visitor_team.full_name AS visitor_team_name,
    home_team_score, visitor_team_score
FROM (${record_fields})
WHERE kind = 'games'
