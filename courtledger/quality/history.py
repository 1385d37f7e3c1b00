"""Track changes in the feed: stat corrections, team renames and player name variants."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from courtledger.operators.groups import join_back, semi_join
from courtledger.operators.sequences import (
    max_aggregate,
    find_consecutive_runs,
    with_preceding_aggregates,
)
from courtledger.plans.games import unpivot_game_sides
from courtledger.schemas import METRICS
from courtledger.workspace import materialize


def _has_multiple_values(metric: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    return (F.min(metric) < F.max(metric)) | count(metric).between(1, count("*") - 1)


def find_corrections(stats: DataFrame) -> DataFrame:
    """Return one row per metric that changed between consecutive deliveries of a stat record."""
    # Few records ever change, so find them with a hash aggregate and sort only their deliveries.
    changed_stats = (
        stats.groupBy("stat_id")
        .agg(reduce(or_, map(_has_multiple_values, METRICS)).alias("varies"))
        .filter("varies")
    )
    deliveries = stats.select("stat_id", "fetched_at", "game_id", *METRICS)
    deliveries = semi_join(deliveries, changed_stats.select("stat_id")).distinct()
    previous_delivery = max_aggregate(struct("fetched_at", *METRICS))
    metric_changes = [
        struct(
            lit(metric).alias("metric"),
            "game_id",
            col("previous.fetched_at").alias("previous_at"),
            col(f"previous.{metric}").alias("old_value"),
            col(metric).alias("new_value"),
        )
        for metric in METRICS
    ]
    return (
        with_preceding_aggregates(
            deliveries, ["stat_id"], ["fetched_at"], previous=previous_delivery
        )
        .filter(col("position") > 1)
        .select("stat_id", "fetched_at", inline(array(*metric_changes)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def build_team_name_history(games: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per team id, with no gaps or overlaps between periods.

    If several names share a timestamp, the one that sorts first is used. Reverting to an earlier
    name starts a new period.
    """
    observed_names = (
        unpivot_game_sides(games, team_id="id", team_name="name")
        .dropna(subset=["team_id", "team_name"])
        .groupBy("team_id", "fetched_at")
        .agg(F.min("team_name").alias("team_name"))
    )
    return find_consecutive_runs(
        observed_names, ["team_id"], ["fetched_at"], "team_name"
    ).select(
        "team_id",
        col("first.fetched_at").alias("valid_from"),
        "team_name",
        col("next.fetched_at").alias("valid_to"),
        col("length").alias("sightings"),
    )


def build_player_directory(stats: DataFrame) -> DataFrame:
    """Return each player's latest name and team.

    Includes counts of their name variants, their games and other players with the same name.
    """
    stat_lines = stats.filter(col("player_id").isNotNull())
    latest_names = (
        stat_lines.groupBy("player_id", "player")
        .agg(F.max(struct("version", "player", "team_id")).alias("latest"))
        .groupBy("player_id")
        .agg(F.max("latest").alias("latest"), count("*").alias("spellings"))
        .select("player_id", "latest.player", "latest.team_id", "spellings")
    )
    game_counts = stat_lines.groupBy("player_id").agg(
        count_distinct("game_id").alias("games")
    )
    players = materialize(latest_names.join(game_counts, "player_id"))
    name_collision_counts = players.groupBy("player").agg(
        (count("*") - 1).alias("namesakes")
    )
    return join_back(players, name_collision_counts, ["player"])
