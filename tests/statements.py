"""Map each query to the reference SQL that defines its expected result."""

from courtledger.statements import render_sql

# Approximations and fitted models, tested separately against error bounds or held-out accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_players",
    "approx_frequent_leaders",
    "approx_points_quartiles",
    "home_win_forecast",
    "margin_factors",
    "player_adjusted_plus_minus",
    "player_points_forecast",
    "player_role_clusters",
    "similar_players",
    "stat_line_anomalies",
}

# SQL statements are named after their output. Queries not listed here share their statement's name.
_SQL_NAME_OVERRIDES = {
    "flatten_folder_job": "flattened_counts",
    "landing_quarantine": "faulty_files",
    "responses_landing_job": "landing_manifest",
    "results_history_job": "result_periods",
    "results_upsert": "match_box",
    "season_backfill": "backfilled_results",
    "stream_box_score_lag": "box_score_lag",
    "stream_landing_intake": "landed_record_ids",
    "stream_landing_overwrites": "overwritten_results",
    "stream_landing_results": "landing_results",
    "stream_match_box": "match_box",
    "stream_player_impact": "lead_counts",
    "stream_response_health": "response_health",
    "stream_scoreboard": "scoreboard",
    "stream_stat_dedup": "stat_versions",
}


def get_query_sql(query_name: str) -> str:
    return render_sql(_SQL_NAME_OVERRIDES.get(query_name, query_name))
