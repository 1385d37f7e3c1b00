SELECT
    player_id,
    season,
    count(*) AS games,
    count(*) FILTER (reached >= 2) AS double_doubles,
    count(*) FILTER (reached >= 3) AS triple_doubles
FROM (
    SELECT *, len([amount FOR amount IN [pts, reb, ast, blk] IF amount >= 10]) AS reached
    FROM (${player_games})
)
WHERE season IS NOT NULL
GROUP BY player_id, season
HAVING double_doubles > 0
