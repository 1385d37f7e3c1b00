WITH sizes AS (
    SELECT
        COLUMNS('_id|game_points|total_'),
        length(COLUMNS('team_name|best_'))
    FROM (${match_box})
),
cells AS (
    SELECT *, true AS is_cell
    FROM sizes UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
),
result_columns AS (
    SELECT unnest([
        'match_id', 'team_id', 'team_name', 'game_points',
        'total_pts', 'total_reb', 'total_ast', 'total_blk',
        'best_scorer', 'best_rebounder', 'best_assist', 'best_blocker'
    ]) AS column_name
)
SELECT
    column_name,
    count(is_cell) AS row_count,
    count(is_cell) - count(size) AS null_count,
    count(*) FILTER (if(
        regexp_matches(column_name, 'team_name|best_'),
        size > 100,
        size NOT BETWEEN -2147483648 AND 2147483647
    )) AS misfits,
    max(size) AS largest
FROM result_columns
LEFT JOIN cells USING (column_name)
GROUP BY column_name
