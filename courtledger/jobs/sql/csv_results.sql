SELECT * REPLACE (
    nullif(best_scorer, '') AS best_scorer,
    nullif(best_rebounder, '') AS best_rebounder,
    nullif(best_assist, '') AS best_assist,
    nullif(best_blocker, '') AS best_blocker
)
FROM (${match_box})
