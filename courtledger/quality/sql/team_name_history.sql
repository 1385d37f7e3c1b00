WITH sides AS (
    SELECT home_team_id AS team_id, home_team.full_name AS full_name, fetched_at FROM games
    UNION ALL
    SELECT visitor_team_id, visitor_team.full_name, fetched_at FROM games
),
seen AS (
    SELECT team_id, fetched_at, min(full_name) AS team_name
    FROM sides
    WHERE team_id IS NOT NULL AND full_name IS NOT NULL
    GROUP BY team_id, fetched_at
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY team_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY team_id, team_name ORDER BY fetched_at) AS island
    FROM seen
)
SELECT
    team_id,
    min(fetched_at) AS valid_from,
    team_name,
    lead(min(fetched_at)) OVER (PARTITION BY team_id ORDER BY min(fetched_at)) AS valid_to,
    count(*) AS sightings
FROM islands
GROUP BY team_id, team_name, island
