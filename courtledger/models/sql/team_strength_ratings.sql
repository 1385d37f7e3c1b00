-- The strengths as a series: the margins, plus 0.7 of the opponents' margins, and so on.
WITH RECURSIVE played AS (${team_games}),
records AS (
    SELECT season, team_id, count(*) AS games, avg(margin) AS avg_margin
    FROM played
    GROUP BY season, team_id
),
series AS (
    SELECT season, team_id, 0 AS depth, avg_margin AS term
    FROM records
    UNION ALL
    SELECT played.season, played.team_id, depth + 1, 0.7 * avg(term)
    FROM played
    JOIN series ON series.season = played.season AND series.team_id = played.opponent_id
    WHERE depth < 100
    GROUP BY played.season, played.team_id, depth
)
SELECT season, team_id, games, avg_margin, 100 + sum(term) AS rating
FROM records
JOIN series USING (season, team_id)
GROUP BY season, team_id, games, avg_margin
