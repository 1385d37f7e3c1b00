WITH results AS (${match_box}),
legacy AS (${match_box_asis}),
findings AS (
    SELECT 'missing' AS finding, * FROM (FROM results EXCEPT ALL FROM legacy)
    UNION ALL
    SELECT
        if(EXISTS (FROM results WHERE results IS NOT DISTINCT FROM surplus), 'repeated', 'wrong'),
        *
    FROM (FROM legacy EXCEPT ALL FROM results) AS surplus
)
SELECT
    match_id,
    team_id,
    count(*) FILTER (finding = 'missing') AS missing_rows,
    count(*) FILTER (finding = 'repeated') AS repeated_rows,
    count(*) FILTER (finding = 'wrong') AS wrong_rows
FROM findings
GROUP BY match_id, team_id
