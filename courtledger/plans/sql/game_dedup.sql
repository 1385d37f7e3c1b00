SELECT
    id AS game_id, game_date, season, status, home_team_id, visitor_team_id,
    home_team_score, visitor_team_score, fetched_at, deliveries
FROM (${current_games})
JOIN (SELECT id, count(*) AS deliveries FROM games GROUP BY id) USING (id)
