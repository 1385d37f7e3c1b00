"""Check results for score mismatches, missing box scores, name collisions and oversized values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructField

from courtledger.operators.groups import get_latest_per_key
from courtledger.plans.games import get_target_scores
from courtledger.plans.results import build_match_results
from courtledger.plans.selection import with_batch_number
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import FINAL_STATUS, MATCH_RESULTS_SCHEMA, STRING

# Column limits of the documented results schema: INT for numbers and VARCHAR(100) for names.
_INT_RANGE = (-(2**31), 2**31 - 1)
_MAX_NAME_LENGTH = 100


def find_score_mismatches(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return results of final games whose official score differs from the sum of player points."""
    results = build_match_results(games, stats, targets, extra=["status", "line_count"])
    return (
        results.withColumn("gap", col("game_points") - col("total_pts"))
        .filter((col("status") == FINAL_STATUS) & ~col("gap").eqNullSafe(0))
        .select(
            "match_id",
            "team_id",
            "team_name",
            "game_points",
            "total_pts",
            "gap",
            "line_count",
        )
    )


def find_games_missing_stats(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the target teams' final games with no stat lines, with a `batch` for refetching."""
    return with_batch_number(
        get_target_scores(games, targets)
        .filter((col("status") == FINAL_STATUS) & col("team_id").isNotNull())
        .select("team_id", col("match_id").alias("game_id"), "season")
        .join(
            stats.select("team_id", "game_id").distinct(),
            ["team_id", "game_id"],
            "left_anti",
        )
        .distinct()
    )


def find_player_name_collisions(stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find teammates who share a name, with the player the box score keeps and the points lost."""
    player_name_keys = ["game_id", "team_id", "player"]
    target_stats = filter_to_targets(
        stats.filter(col("player_id").isNotNull()), targets
    )
    points = coalesce("pts", lit(0))
    return (
        get_latest_per_key(target_stats, [*player_name_keys, "player_id"])
        .groupBy(*player_name_keys)
        .agg(
            count("*").alias("players"),
            max_by("player_id", "version").alias("kept_player_id"),
            (F.sum(points) - max_by(points, "version")).alias("lost_pts"),
        )
        .filter(col("players") > 1)
        .withColumnRenamed("game_id", "match_id")
    )


def _value_or_length(field: StructField) -> Column:
    return (
        length(field.name).cast("bigint")
        if field.dataType == STRING
        else col(field.name)
    )


def _exceeds_column_limit(field: StructField) -> Column:
    allowed_range = (0, _MAX_NAME_LENGTH) if field.dataType == STRING else _INT_RANGE
    return ~_value_or_length(field).between(*allowed_range)


def has_out_of_range_value() -> Column:
    """Return a predicate for result rows with a value outside the documented column limits."""
    return reduce(or_, map(_exceeds_column_limit, MATCH_RESULTS_SCHEMA))


def profile_result_columns(results: DataFrame) -> DataFrame:
    """Return each result column's row, null and out-of-range counts and maximum value or length."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            count_if(_exceeds_column_limit(field)).alias("misfits"),
            F.max(_value_or_length(field)).alias("largest"),
        )
        for field in MATCH_RESULTS_SCHEMA
    ]
    return results.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
