-- The results of each game are worked out in full at each of its instants.
WITH instants AS (
    SELECT
        *,
        row_number() OVER in_game AS moment,
        lead(instant) OVER in_game AS next_instant
    FROM (
        SELECT id AS of_game, fetched_at AS instant FROM games
        UNION
        SELECT game_id, fetched_at FROM player_stats
    )
    WINDOW in_game AS (PARTITION BY of_game ORDER BY instant)
),
games_by_then AS (
    SELECT games.* REPLACE ({'game': id, 'moment': moment} AS id)
    FROM games JOIN instants ON id = of_game AND fetched_at <= instant
),
stats_by_then AS (
    SELECT player_stats.* REPLACE ({'game': game_id, 'moment': moment} AS game_id)
    FROM player_stats JOIN instants ON game_id = of_game AND fetched_at <= instant
),
states AS (
    SELECT DISTINCT * REPLACE (match_id.game AS match_id), match_id.moment AS moment
    FROM (
        WITH games AS (FROM games_by_then), player_stats AS (FROM stats_by_then)
        FROM (${match_box})
    )
),
runs AS (
    SELECT
        states.*,
        instant,
        next_instant,
        states.moment - row_number() OVER (
            PARTITION BY
                match_id, team_id, team_name, game_points, total_pts, total_reb, total_ast,
                total_blk, best_scorer, best_rebounder, best_assist, best_blocker
            ORDER BY states.moment
        ) AS run
    FROM states JOIN instants ON match_id = of_game AND states.moment = instants.moment
)
SELECT * EXCLUDE (run)
FROM (
    SELECT
        * EXCLUDE (moment, instant, next_instant),
        min(instant) AS valid_from,
        arg_max_null(next_instant, moment) AS valid_to
    FROM runs
    GROUP BY ALL
)
