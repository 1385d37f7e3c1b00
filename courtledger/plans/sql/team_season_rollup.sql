SELECT
    ['team_season', 'team', 'season', 'all'][grouping(team_name, season) + 1] AS grain,
    team_name,
    season,
    count(*) AS games,
    sum(game_points)::BIGINT AS points,
    sum(total_reb)::BIGINT AS reb,
    sum(total_ast)::BIGINT AS ast,
    sum(total_blk)::BIGINT AS blk,
    avg(game_points) AS avg_points
FROM (${detailed_results})
GROUP BY CUBE (team_name, season)
