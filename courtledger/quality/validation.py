"""Validate game and stat records, listing each record's rule violations in `broken_rules`."""

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, least, lit, size

from courtledger.functions.names import is_blank
from courtledger.functions.rules import all_matching_rules
from courtledger.operators.groups import GroupingStrategy, get_latest_per_key
from courtledger.schemas import FINAL_STATUS, METRICS, SIDES
from courtledger.sinks.parquet import get_quarantined_rows, write_with_quarantine


def _on_either_side(condition: Callable[[str], Column]) -> Column:
    return reduce(or_, (condition(f"{side}_team") for side in SIDES))


def check_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Validate each game's latest record against `teams` and check its date and final score."""
    latest_games = get_latest_per_key(games, ["id"], version="fetched_at")
    for side in SIDES:
        team_lookup = teams.select("id", "full_name").toDF(
            f"{side}_team_id", f"{side}_team_listed"
        )
        latest_games = latest_games.join(team_lookup, f"{side}_team_id", "left")

    rules = {
        "missing_team": _on_either_side(
            lambda team: isnull(f"{team}_id") | isnull(f"{team}.full_name")
        ),
        "same_team": col("home_team_id") == col("visitor_team_id"),
        "unknown_team": _on_either_side(
            lambda team: isnotnull(f"{team}_id") & isnull(f"{team}_listed")
        ),
        "name_mismatch": _on_either_side(
            lambda team: col(f"{team}.full_name") != col(f"{team}_listed")
        ),
        "no_date": isnull("game_date"),
        "bad_final_score": (col("status") == FINAL_STATUS)
        & (
            _on_either_side(
                lambda team: isnull(f"{team}_score") | (col(f"{team}_score") < 0)
            )
            | (col("home_team_score") == col("visitor_team_score"))
        ),
    }
    return latest_games.select(
        *games.columns, all_matching_rules(rules).alias("broken_rules")
    )


def check_stat_lines(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Validate each distinct stat line delivery against its game and check names and metrics."""
    known_games = get_latest_per_key(games, ["id"], version="fetched_at").select(
        col("id").alias("game_id"),
        "home_team_id",
        "visitor_team_id",
        lit(True).alias("known"),
    )
    is_team_in_game = _on_either_side(
        lambda team: col(f"{team}_id").eqNullSafe(col("team_id"))
    )
    null_metric_count = reduce(add, (isnull(metric).cast("int") for metric in METRICS))
    player = col("player")
    rules = {
        "unknown_game": isnull("known"),
        "team_not_in_game": col("known") & ~is_team_in_game,
        "no_team_name": is_blank(col("team.full_name")),
        "no_player_name": is_blank(player["first_name"])
        & is_blank(player["last_name"]),
        "negative_metric": least(*METRICS) < 0,
        "partial_metrics": null_metric_count.between(1, len(METRICS) - 1),
    }
    game_grouping = GroupingStrategy.measure(player_stats, ["game_id"])
    deduplicated_stats = get_latest_per_key(
        game_grouping.gather(player_stats), ["game_id", "id", "fetched_at"], "id"
    )
    return game_grouping.join(deduplicated_stats, known_games, "left").select(
        *player_stats.columns, all_matching_rules(rules).alias("broken_rules")
    )


def quarantine_records(checked_records: DataFrame, folder: str) -> DataFrame:
    """Write valid records, quarantine the rest, and return one row per violated `rule`."""
    stored_records = write_with_quarantine(
        checked_records, size("broken_rules") > 0, folder
    )
    return get_quarantined_rows(stored_records).withColumn(
        "rule", explode("broken_rules")
    )
