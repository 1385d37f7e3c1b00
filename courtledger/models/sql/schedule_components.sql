WITH RECURSIVE edges AS (SELECT DISTINCT season, team_id, opponent_id FROM (${team_games})),
-- A group's smallest team has no smaller opponent, so only such teams start a search.
reached AS (
    SELECT season, team_id, team_id AS origin_id
    FROM edges
    GROUP BY season, team_id
    HAVING team_id < min(opponent_id)
    UNION
    SELECT season, opponent_id, origin_id
    FROM reached
    JOIN edges USING (season, team_id)
    WHERE opponent_id > origin_id
)
SELECT
    season,
    team_id,
    min(origin_id) AS group_id,
    count(*) OVER (PARTITION BY season, min(origin_id)) AS group_size
FROM reached
GROUP BY season, team_id
