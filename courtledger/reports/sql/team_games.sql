WITH decided AS (${decided_games})
SELECT *, points_for - points_against AS margin, points_for > points_against AS won
FROM (
    SELECT
        id AS game_id, game_date, season, postseason, true AS is_home,
        home_team_id AS team_id, visitor_team_id AS opponent_id,
        home_team_score AS points_for, visitor_team_score AS points_against
    FROM decided
    UNION ALL
    SELECT
        id, game_date, season, postseason, false,
        visitor_team_id, home_team_id,
        visitor_team_score, home_team_score
    FROM decided
)
