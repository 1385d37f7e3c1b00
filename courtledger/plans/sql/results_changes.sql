WITH old_rows AS (SELECT * EXCLUDE (season) FROM (${published_results})),
new_rows AS (
    SELECT *
    FROM (${match_box})
    WHERE match_id IN (
        SELECT id FROM games WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    )
)
SELECT 'removed' AS change_kind, * FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT 'added', * FROM (FROM new_rows EXCEPT FROM old_rows)
