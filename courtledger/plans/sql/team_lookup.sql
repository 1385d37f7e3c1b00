SELECT list_order, team_name, max(teams.id) AS team_id, count(teams.id) AS candidates
FROM target_teams
LEFT JOIN teams ON full_name = team_name
GROUP BY list_order, team_name
