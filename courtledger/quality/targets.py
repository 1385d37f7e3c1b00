"""Check the target list. Names must match exactly, so a typo or a team rename drops data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, lit, lower, trim

from courtledger.operators.groups import not_matching, get_top_n_per_group
from courtledger.plans.games import get_latest_games, unpivot_game_sides
from courtledger.plans.targets import (
    get_matched_targets,
    resolve_targets,
    get_unmatched_targets,
)


def _normalize_name(column_name: str) -> Column:
    return lower(trim(column_name)).alias("loose_name")


def suggest_name_corrections(
    targets: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Suggest the most likely team for each unmatched target name, with the match type in `clue`.

    Matching ignores case and leading or trailing spaces. A team's current name ('spelling') takes
    precedence over other names in its games ('former_name'), and ties go to the highest id. The
    suggestion columns are null if nothing matches.
    """
    team_lookup = teams.select(
        col("id").alias("team_id"), col("full_name").alias("current_name")
    )
    delivered_names = (
        unpivot_game_sides(games, team_id="id", name="name")
        .select("team_id", "name")
        .distinct()
    )
    candidates = team_lookup.select(
        _normalize_name("current_name"), lit("spelling").alias("clue"), "*"
    ).union(
        delivered_names.join(team_lookup, "team_id").select(
            _normalize_name("name"), lit("former_name"), *team_lookup.columns
        )
    )
    unmatched_targets = get_unmatched_targets(resolve_targets(targets, teams)).select(
        "*", _normalize_name("team_name")
    )
    match_order = [col("clue") != "spelling", desc("team_id")]
    best_matches = get_top_n_per_group(
        unmatched_targets.join(candidates, "loose_name", "left"),
        ["team_name"],
        match_order,
        1,
    )
    return best_matches.select("team_name", "clue", *team_lookup.columns)


def count_dropped_target_records(
    games: DataFrame, stats: DataFrame, targets: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count records with a target team's id that the name filter drops, by team and delivered name.

    `scores` counts the sides of the latest game records, and `stat_records` counts distinct stat
    records.
    """
    sides = unpivot_game_sides(get_latest_games(games), team_id="id", team_name="name")
    matched_targets = get_matched_targets(resolve_targets(targets, teams))
    return (
        sides.select("team_id", "team_name", "side")
        .unionByName(
            stats.select("team_id", "team_name", "stat_id"), allowMissingColumns=True
        )
        .transform(not_matching, targets.select("team_name"))
        .groupBy("team_id", col("team_name").alias("delivered_name"))
        .agg(
            count("side").alias("scores"),
            count_distinct("stat_id").alias("stat_records"),
        )
        .join(matched_targets, "team_id")
        .select("team_id", "team_name", "delivered_name", "scores", "stat_records")
    )
