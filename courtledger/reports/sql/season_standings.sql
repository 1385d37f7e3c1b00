WITH records AS (
    SELECT
        season,
        team_id,
        league,
        count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses,
        sum(points_for)::BIGINT AS points_for,
        sum(points_against)::BIGINT AS points_against,
        wins / count(*) AS win_share
    FROM (${team_games})
    LEFT JOIN teams ON teams.id = team_id
    WHERE postseason IS NOT TRUE
    GROUP BY season, team_id, league
)
SELECT *, (rank() OVER (PARTITION BY season, league ORDER BY win_share DESC))::INTEGER AS place
FROM records
