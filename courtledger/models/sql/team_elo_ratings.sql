WITH RECURSIVE played AS (
    SELECT
        *,
        date_trunc('month', game_date)::DATE AS month_start,
        dense_rank() OVER (ORDER BY date_trunc('month', game_date)) AS month_number
    FROM (${team_games})
),
ratings AS (
    SELECT DISTINCT team_id, 0::BIGINT AS month_number, 1500::DOUBLE AS rating
    FROM played
    UNION ALL
    SELECT
        own.team_id,
        own.month_number + 1,
        own.rating + least(20, 700 / count(*)) * coalesce(
            sum(won::INTEGER - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0
        )
    FROM ratings AS own
    LEFT JOIN played ON played.team_id = own.team_id AND played.month_number = own.month_number + 1
    LEFT JOIN ratings AS other ON other.team_id = played.opponent_id
    WHERE own.month_number < (SELECT max(month_number) FROM played)
    GROUP BY own.team_id, own.month_number, own.rating
)
SELECT team_id, month_start, count(*) AS games, rating
FROM played
JOIN ratings USING (team_id, month_number)
GROUP BY team_id, month_start, rating
