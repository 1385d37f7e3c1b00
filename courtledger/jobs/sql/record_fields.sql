-- Expects JSON objects as records.record. A field of the wrong JSON type is null.
WITH fields AS (
    SELECT
        * EXCLUDE (record),
        [
            if(json_type(field) IN ('BIGINT', 'UBIGINT'), try_cast(field AS BIGINT), NULL)
            FOR field IN json_extract(record, [
                'id', 'season', '/home_team/id', '/visitor_team/id', 'home_team_score',
                'visitor_team_score', '/game/id', '/team/id', 'pts', 'reb', 'ast', 'blk',
                '/player/id'
            ])
        ] AS numbers,
        [
            if(json_type(field) = 'VARCHAR', json_extract_string(field, '$'), NULL)
            FOR field IN json_extract(record, [
                'game_date', 'status', '/home_team/full_name', '/visitor_team/full_name',
                '/team/full_name', '/player/first_name', '/player/last_name'
            ])
        ] AS texts
    FROM records
)
SELECT
    * EXCLUDE (numbers, texts),
    numbers[1] AS id,
    try_cast(numbers[2] AS INTEGER) AS season,
    numbers[3] AS home_team_id,
    numbers[4] AS visitor_team_id,
    numbers[5] AS home_team_score,
    numbers[6] AS visitor_team_score,
    numbers[7] AS game_id,
    numbers[8] AS team_id,
    numbers[9] AS pts,
    numbers[10] AS reb,
    numbers[11] AS ast,
    numbers[12] AS blk,
    numbers[13] AS player_id,
    try_cast(regexp_extract(texts[1], '^\d{4}-\d{2}-\d{2}\z') AS DATE) AS game_date,
    texts[2] AS status,
    {'full_name': texts[3]} AS home_team,
    {'full_name': texts[4]} AS visitor_team,
    {'full_name': texts[5]} AS team,
    {'first_name': texts[6], 'last_name': texts[7]} AS player
FROM fields
