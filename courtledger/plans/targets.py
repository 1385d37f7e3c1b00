"""Resolve and filter by the manually maintained list of teams to report on.

The list grows with the number of teams, so it is joined as a table, never inlined as a literal or
given a broadcast hint. Spark broadcasts it while it is small enough, and otherwise falls back to a
shuffle join and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from courtledger.errors import require_no_violations
from courtledger.operators.groups import join_back, semi_join
from courtledger.schemas import FEED_SCHEMAS
from courtledger.session import create_small_dataframe

UNKNOWN_TARGETS_MESSAGE = "Target names that match no team"


def create_target_list(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a target list from a small number of names, such as command-line arguments."""
    return create_small_dataframe(
        spark, list(enumerate(names, start=1)), FEED_SCHEMAS["target_teams"]
    )


def filter_to_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep rows whose `team_name` exactly matches a target. Duplicate targets add no rows."""
    return semi_join(df.filter(isnotnull("team_name")), targets.select("team_name"))


def resolve_targets(
    targets: DataFrame, teams: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up each target's `team_id` and the number of teams with that name.

    A re-established franchise has several ids under one name, and the highest is the current one.
    An unmatched name keeps its row with a null id, or raises `FeedError` if `strict` is set.
    """
    teams_by_name = teams.groupBy(col("full_name").alias("team_name")).agg(
        F.max("id").alias("team_id"), count("*").alias("candidates")
    )
    resolved_targets = (
        join_back(targets, teams_by_name, ["team_name"], "left")
        .select("list_order", "team_name", "team_id", "candidates")
        .fillna({"candidates": 0})
    )
    if strict:
        require_no_violations(
            get_unmatched_targets(resolved_targets), UNKNOWN_TARGETS_MESSAGE
        )
    return resolved_targets


def get_unmatched_targets(resolved_targets: DataFrame) -> DataFrame:
    """Return the distinct target names that match no team."""
    return (
        resolved_targets.filter(col("team_id").isNull()).select("team_name").distinct()
    )


def get_matched_targets(resolved_targets: DataFrame) -> DataFrame:
    """Return the distinct teams that match a target name."""
    return (
        resolved_targets.filter(col("team_id").isNotNull())
        .select("team_id", "team_name")
        .distinct()
    )
