WITH collected AS (
    SELECT 'landing' AS source, * EXCLUDE (version, file_path, modified_at, record_number)
    FROM (WITH records AS (${file_records}) FROM (${record_fields}))
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) = 1
    UNION ALL BY NAME
    SELECT 'responses' AS source, * EXCLUDE (version)
    FROM (WITH records AS (${response_records}) FROM (${record_fields}))
    WHERE kind IN ('games', 'stats')
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) = 1
),
typed AS (
    FROM (
        SELECT 'games' AS kind, * FROM games
        UNION ALL BY NAME
        SELECT 'stats' AS kind, * FROM player_stats
    )
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC) = 1
),
compared AS (
    SELECT
        source,
        c.kind,
        c.id AS record_id,
        unnest(CASE
            WHEN t.id IS NULL THEN [('id', c.id, t.id)]
            WHEN c.kind = 'games' THEN [
                ('home_team_id', c.home_team_id, t.home_team_id),
                ('visitor_team_id', c.visitor_team_id, t.visitor_team_id),
                ('home_team_score', c.home_team_score, t.home_team_score),
                ('visitor_team_score', c.visitor_team_score, t.visitor_team_score)
            ]
            ELSE [
                ('game_id', c.game_id, t.game_id),
                ('team_id', c.team_id, t.team_id),
                ('player_id', c.player_id, t.player_id),
                ('pts', c.pts, t.pts),
                ('reb', c.reb, t.reb),
                ('ast', c.ast, t.ast),
                ('blk', c.blk, t.blk)
            ]
        END) AS field
    FROM collected AS c LEFT JOIN typed AS t ON c.kind = t.kind AND c.id = t.id
    WHERE c.id IS NOT NULL
)
SELECT
    source, kind, record_id,
    field[1] AS field_name, field[2] AS collected_value, field[3] AS stored_value
FROM compared
WHERE field[2] IS DISTINCT FROM field[3]
