WITH checked AS (
    SELECT
        game.id AS game_id,
        unnest([
            CASE WHEN home_team_id IS NULL OR home_team.full_name IS NULL
                OR visitor_team_id IS NULL OR visitor_team.full_name IS NULL
                THEN 'missing_team' END,
            CASE WHEN home_team_id = visitor_team_id THEN 'same_team' END,
            CASE WHEN home_team_id IS DISTINCT FROM home.id
                OR visitor_team_id IS DISTINCT FROM visitor.id
                THEN 'unknown_team' END,
            CASE WHEN home_team.full_name <> home.full_name
                OR visitor_team.full_name <> visitor.full_name
                THEN 'name_mismatch' END,
            CASE WHEN game_date IS NULL THEN 'no_date' END,
            CASE WHEN status = 'Final' AND (
                home_team_score >= 0 AND visitor_team_score >= 0
                AND home_team_score <> visitor_team_score
            ) IS NOT TRUE THEN 'bad_final_score' END
        ]) AS rule,
        season
    FROM (${current_games}) AS game
    LEFT JOIN teams AS home ON home.id = home_team_id
    LEFT JOIN teams AS visitor ON visitor.id = visitor_team_id
)
SELECT * FROM checked WHERE rule IS NOT NULL
