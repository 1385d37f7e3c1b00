SELECT
    season,
    team_id,
    count(*) FILTER (is_home) AS home_games,
    count(*) FILTER (is_home AND won) AS home_wins,
    avg(margin) FILTER (is_home) AS home_margin,
    count(*) FILTER (NOT is_home) AS away_games,
    count(*) FILTER (NOT is_home AND won) AS away_wins,
    avg(margin) FILTER (NOT is_home) AS away_margin
FROM (${team_games})
GROUP BY season, team_id
