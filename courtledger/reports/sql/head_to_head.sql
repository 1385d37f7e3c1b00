WITH meetings AS (
    SELECT
        *,
        least(home_team_id, visitor_team_id) AS team_a,
        greatest(home_team_id, visitor_team_id) AS team_b,
        if(home_team_score > visitor_team_score, home_team_id, visitor_team_id) AS winner_id
    FROM (${decided_games})
)
SELECT
    team_a,
    team_b,
    count(*) AS games,
    count(*) FILTER (winner_id = team_a) AS wins_a,
    count(*) FILTER (winner_id = team_b) AS wins_b,
    sum(if(team_a = home_team_id, home_team_score, visitor_team_score))::BIGINT AS points_a,
    sum(if(team_b = home_team_id, home_team_score, visitor_team_score))::BIGINT AS points_b,
    max(game_date) AS last_date,
    last(winner_id ORDER BY game_date, id) AS last_winner_id
FROM meetings
GROUP BY team_a, team_b
