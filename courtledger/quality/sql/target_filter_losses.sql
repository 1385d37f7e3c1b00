WITH current_games AS (${current_games}),
delivered AS (
    SELECT home_team_id AS team_id, home_team.full_name AS delivered_name, NULL AS stat_id
    FROM current_games
    UNION ALL
    SELECT visitor_team_id, visitor_team.full_name, NULL FROM current_games
    UNION ALL
    SELECT DISTINCT team_id, team.full_name, id FROM player_stats
)
SELECT
    team_id, team_name, delivered_name,
    count(*) FILTER (stat_id IS NULL) AS scores,
    count(stat_id) AS stat_records
FROM delivered
JOIN (SELECT DISTINCT team_id, team_name FROM (${team_lookup})) USING (team_id)
WHERE NOT EXISTS (FROM target_teams WHERE target_teams.team_name = delivered_name)
GROUP BY team_id, team_name, delivered_name
