WITH leading_lines AS (
    SELECT match_id, team_id, metric, player, amount
    FROM (${stat_dedup}) UNPIVOT (amount FOR metric IN (pts, reb, ast, blk))
    QUALIFY amount = max(amount) OVER (PARTITION BY match_id, team_id, metric)
)
SELECT *, count(*) OVER (PARTITION BY match_id, team_id, metric) AS co_leaders
FROM leading_lines
