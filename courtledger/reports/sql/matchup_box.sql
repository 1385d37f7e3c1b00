WITH totals AS (${team_totals})
SELECT
    id AS game_id, home_team_id, visitor_team_id, home_team_score - visitor_team_score AS margin,
    home.reb AS home_reb, home.ast AS home_ast, home.blk AS home_blk,
    visitor.reb AS visitor_reb, visitor.ast AS visitor_ast, visitor.blk AS visitor_blk
FROM (${decided_games})
LEFT JOIN totals AS home ON home.game_id = id AND home.team_id = home_team_id
LEFT JOIN totals AS visitor ON visitor.game_id = id AND visitor.team_id = visitor_team_id
