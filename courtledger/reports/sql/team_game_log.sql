SELECT
    team_id, game_id, season, opponent_id, is_home, points_for, points_against,
    row_number() OVER so_far AS game_number,
    count(*) FILTER (won) OVER so_far AS wins_so_far,
    (game_date - lag(game_date) OVER so_far)::INTEGER AS days_since_last
FROM (${team_games})
WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
