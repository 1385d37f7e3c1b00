-- The lines that the adjusted plus-minus rests on, each with its signed share of five places.
WITH latest AS (
    SELECT * FROM player_stats
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id ORDER BY fetched_at DESC, id DESC
    ) = 1
),
timed AS (
    SELECT
        game_id, team_id, player_id,
        60 * try_cast(time_played[:2] AS INTEGER) + try_cast(time_played[4:] AS INTEGER) AS played
    FROM latest
    WHERE regexp_full_match(time_played, '[0-9]{2}:[0-9]{2}') AND played > 0
)
SELECT
    season, game_id, player_id,
    home_team_score - visitor_team_score AS home_margin,
    if(team_id = home_team_id, 5, -5) * played / sum(played) OVER (PARTITION BY game_id, team_id)
        AS share
FROM timed JOIN (${decided_games}) ON game_id = id
WHERE team_id IN (home_team_id, visitor_team_id)
QUALIFY count(DISTINCT team_id) OVER (PARTITION BY game_id) = 2
