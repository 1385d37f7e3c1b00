WITH moves AS (
    SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS came_from
    FROM (${player_games})
    WHERE game_date IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (came_from IS DISTINCT FROM team_id) OVER (
            PARTITION BY player_id ORDER BY game_date, game_id
        ) AS stint
    FROM moves
)
SELECT
    player_id,
    stint,
    team_id,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    count(*) AS games,
    max(came_from) FILTER (came_from <> team_id) AS previous_team_id
FROM numbered
GROUP BY player_id, stint, team_id
