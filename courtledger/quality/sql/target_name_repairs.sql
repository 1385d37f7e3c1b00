WITH delivered AS (
    SELECT home_team_id AS id, home_team.full_name AS name FROM games
    UNION
    SELECT visitor_team_id, visitor_team.full_name FROM games
),
clues AS (
    SELECT full_name AS name, 'spelling' AS clue, id, full_name FROM teams
    UNION ALL
    SELECT name, 'former_name', id, full_name FROM delivered JOIN teams USING (id)
)
SELECT team_name, clue, id AS team_id, full_name AS current_name
FROM target_teams
LEFT JOIN clues ON lower(trim(name, ' ')) = lower(trim(team_name, ' '))
WHERE team_name NOT IN (SELECT full_name FROM teams)
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY clue = 'spelling' DESC, id DESC) = 1
