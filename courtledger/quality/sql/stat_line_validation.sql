WITH checked AS (
    SELECT
        line.id AS stat_id,
        line.fetched_at,
        unnest([
            CASE WHEN known.id IS NULL THEN 'unknown_game' END,
            CASE WHEN known.id IS NOT NULL
                AND (team_id IN (home_team_id, visitor_team_id)) IS NOT TRUE
                THEN 'team_not_in_game' END,
            CASE WHEN coalesce(team.full_name, '') = '' THEN 'no_team_name' END,
            CASE WHEN concat(player.first_name, player.last_name) = '' THEN 'no_player_name' END,
            CASE WHEN pts < 0 OR reb < 0 OR ast < 0 OR blk < 0 THEN 'negative_metric' END,
            CASE WHEN list_count([pts, reb, ast, blk]) IN (1, 2, 3) THEN 'partial_metrics' END
        ]) AS rule,
        game_id
    FROM player_stats AS line
    LEFT JOIN (${current_games}) AS known ON known.id = game_id
)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
