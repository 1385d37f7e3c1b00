SELECT (row_number() OVER (ORDER BY total DESC, player))::INTEGER AS place, *
FROM (${player_impact})
QUALIFY place <= 8
