SELECT
    (row_number() OVER (ORDER BY count(*) DESC, best_scorer))::INTEGER AS place,
    best_scorer,
    count(*) AS games
FROM (${match_box})
WHERE best_scorer <> ''
GROUP BY best_scorer
QUALIFY place <= 5
