WITH records AS (${file_records})
SELECT file_path, record_number, kind, id AS record_id, if(kind = 'games', id, game_id) AS game_id
FROM (${record_fields})
