WITH entries AS (
    SELECT
        player_id,
        first(player ORDER BY fetched_at DESC, id DESC) AS player,
        first(team_id ORDER BY fetched_at DESC, id DESC) AS team_id,
        count(DISTINCT player) AS spellings,
        count(DISTINCT game_id) AS games
    FROM (${named_stats})
    WHERE player_id IS NOT NULL
    GROUP BY player_id
)
SELECT *, count(*) OVER (PARTITION BY player) - 1 AS namesakes
FROM entries
