SELECT
    * EXCLUDE (player),
    s.team.full_name AS team_name,
    concat_ws(' ', s.player.first_name, s.player.last_name) AS player
FROM player_stats AS s
