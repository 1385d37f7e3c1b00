WITH islands AS (
    SELECT
        *,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY team_id, season, won ORDER BY game_date, game_id)
            AS island,
        lead(game_id) OVER in_order IS NULL AS is_last_game
    FROM (${team_games})
    WINDOW in_order AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
)
SELECT
    team_id,
    first(game_id ORDER BY game_date, game_id) AS first_game_id,
    season,
    won,
    count(*) AS games,
    min(game_date) AS start_date,
    max(game_date) AS end_date,
    bool_or(is_last_game) AS is_last
FROM islands
GROUP BY team_id, season, won, island
