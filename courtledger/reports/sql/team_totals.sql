SELECT game_id, team_id, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast, sum(blk)::BIGINT AS blk
FROM (${player_games})
GROUP BY game_id, team_id
