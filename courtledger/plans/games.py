"""Deduplicate game deliveries to their latest state and unpivot them to one row per team and game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, when

from courtledger.operators.groups import get_latest_per_key
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import FINAL_STATUS, SIDES


def get_latest_games(games: DataFrame) -> DataFrame:
    """Return the latest delivery of each game."""
    return get_latest_per_key(games, ["game_id"])


def get_latest_games_with_counts(games: DataFrame) -> DataFrame:
    """Return the latest delivery of each game, with the game's delivery count."""
    state = struct(
        "game_date",
        "season",
        "status",
        *[f"{side}_team_id" for side in SIDES],
        *[f"{side}_team_score" for side in SIDES],
        "fetched_at",
    )
    return (
        games.groupBy("game_id")
        .agg(max_by(state, "version").alias("state"), count("*").alias("deliveries"))
        .select("game_id", "state.*", "deliveries")
    )


def unpivot_game_sides(games: DataFrame, **fields: str) -> DataFrame:
    """Unpivot each game into two rows, one per `side`, in a single scan.

    Each keyword maps an output column to a per-side field: `points="score"` takes `points` from
    `home_team_score` or `visitor_team_score`.
    """

    def build_side_struct(side: str) -> Column:
        side_cols = [
            col(f"{side}_team_{field}").alias(name) for name, field in fields.items()
        ]
        return struct(lit(side).alias("side"), *side_cols)

    return games.select("*", inline(array(*map(build_side_struct, SIDES))))


def get_target_scores(games: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per game and side whose team name is a target, with its latest `points`."""
    sides = unpivot_game_sides(
        get_latest_games(games), team_name="name", team_id="id", points="score"
    )
    return filter_to_targets(sides, targets).withColumnRenamed("game_id", "match_id")


def decided_games(games: DataFrame) -> DataFrame:
    """Return the latest games that count in win-loss records: final, dated, distinct teams, not tied."""
    return get_latest_games(games).filter(
        (col("status") == FINAL_STATUS)
        & col("game_date").isNotNull()
        & (col("home_team_id") != col("visitor_team_id"))
        & (col("home_team_score") != col("visitor_team_score"))
    )


def get_team_games(games: DataFrame) -> DataFrame:
    """Return two rows per decided game, one from each team's perspective."""
    sides = unpivot_game_sides(decided_games(games), team_id="id", points_for="score")
    is_home = col("side") == "home"

    def get_opponent_field(field: str) -> Column:
        visitor = col(f"visitor_team_{field}")
        home = col(f"home_team_{field}")
        return when(is_home, visitor).otherwise(home)

    return sides.select(
        "team_id",
        "game_id",
        "game_date",
        "season",
        "postseason",
        get_opponent_field("id").alias("opponent_id"),
        is_home.alias("is_home"),
        "points_for",
        get_opponent_field("score").alias("points_against"),
        (col("points_for") - get_opponent_field("score")).alias("margin"),
        (col("points_for") > get_opponent_field("score")).alias("won"),
    )
