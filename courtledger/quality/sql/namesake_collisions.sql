WITH own_lines AS (
    SELECT *
    FROM (${named_stats})
    WHERE player_id IS NOT NULL AND team_name IN (SELECT team_name FROM target_teams)
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id, player ORDER BY fetched_at DESC, id DESC
    ) = 1
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY game_id, team_id, player ORDER BY fetched_at DESC, id DESC
        ) AS age
    FROM own_lines
)
SELECT
    game_id AS match_id,
    team_id,
    player,
    count(*) AS players,
    max(player_id) FILTER (age = 1) AS kept_player_id,
    coalesce(sum(pts) FILTER (age > 1), 0)::BIGINT AS lost_pts
FROM ranked
GROUP BY game_id, team_id, player
HAVING players > 1
