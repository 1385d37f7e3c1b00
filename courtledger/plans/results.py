"""Build match results: each target team's score and box score per game."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from courtledger.operators.groups import semi_join
from courtledger.plans.box_scores import (
    TEAM_GAME_KEYS,
    aggregate_box_scores,
    get_latest_lines,
    aggregate_target_box_scores,
)
from courtledger.plans.games import unpivot_game_sides, get_target_scores
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import MATCH_RESULTS_SCHEMA
from courtledger.workspace import spool

RESULT_COLUMNS = MATCH_RESULTS_SCHEMA.fieldNames()


def build_match_results(
    games: DataFrame,
    stats: DataFrame,
    targets: DataFrame,
    extra: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Build the results table from game and stat deliveries of any season and status.

    Scores are joined to box scores on game and team. `extra` lists additional columns to prepend:
    any game column, such as `season`, or `line_count`. If `stats` is already partitioned by game,
    set `in_place` to avoid reshuffling it, regardless of the size of the target list.
    """
    scores = get_target_scores(games, targets).withColumnRenamed(
        "points", "game_points"
    )
    # Use a sort-merge join: both sides grow with the number of games, and the box scores are
    # already sorted by the join key.
    box_scores = aggregate_target_box_scores(stats, targets, in_place).hint("merge")
    return (
        scores.drop("team_name")
        .join(box_scores, TEAM_GAME_KEYS)
        .select(*extra, *RESULT_COLUMNS)
    )


def build_legacy_results(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build the results table with the legacy logic, to compare with old output during a migration.

    The legacy logic does not deduplicate game deliveries, matches visitors by nickname, applies the
    team filter only after selecting the latest stat lines, and joins scores to box scores on game
    alone.
    """
    sides = unpivot_game_sides(
        games, name="name", nickname="nickname", game_points="score"
    )
    lookup_name = when(col("side") == "home", col("name")).otherwise(col("nickname"))
    scores = filter_to_targets(
        sides.withColumn("team_name", lookup_name), targets
    ).select(col("game_id").alias("match_id"), "game_points")
    box_scores = aggregate_box_scores(
        filter_to_targets(get_latest_lines(stats), targets)
    ).hint("merge")
    return scores.join(box_scores, "match_id").select(*RESULT_COLUMNS)


def _count_row_occurrences(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Count each distinct result row's occurrences in the two tables, as `old` and `new`."""
    is_new = col("is_new")
    return (
        old_results.withColumn("is_new", lit(False))
        .unionByName(new_results.withColumn("is_new", lit(True)))
        .groupBy(*RESULT_COLUMNS)
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )


def find_legacy_discrepancies(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count missing, duplicate and incorrect legacy result rows for each affected game and team."""
    old_count, new_count = col("old"), col("new")
    discrepancy_rules = {
        "missing_rows": old_count < new_count,
        "repeated_rows": (old_count > new_count) & (new_count > 0),
        "wrong_rows": new_count == 0,
    }
    discrepancy_counts = [
        F.sum(when(condition, F.abs(old_count - new_count)).otherwise(0)).alias(name)
        for name, condition in discrepancy_rules.items()
    ]
    row_counts = _count_row_occurrences(
        build_legacy_results(games, stats, targets),
        build_match_results(games, stats, targets),
    )
    return (
        row_counts.filter(old_count != new_count)
        .groupBy(*TEAM_GAME_KEYS)
        .agg(*discrepancy_counts)
    )


def filter_by_fetch_time(
    deliveries: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the deliveries fetched between `start` (inclusive) and `end` (exclusive)."""
    if start:
        deliveries = deliveries.filter(col("fetched_at") >= start)
    if end:
        deliveries = deliveries.filter(col("fetched_at") < end)
    return deliveries


def find_restatements(
    games: DataFrame, stats: DataFrame, targets: DataFrame, published_at: datetime
) -> DataFrame:
    """Return result rows 'removed' or 'added' since `published_at`, for games fetched before then.

    Only games with a later delivery can have changed, so only those are recomputed.
    """
    known_game_ids = filter_by_fetch_time(games, end=published_at).select("game_id")
    later_game_ids = [
        filter_by_fetch_time(df, start=published_at).select("game_id")
        for df in (games, stats)
    ]
    revised_game_ids = spool(
        later_game_ids[0]
        .union(later_game_ids[1])
        .distinct()
        .join(known_game_ids.distinct(), "game_id")
    )
    games, stats = (spool(semi_join(df, revised_game_ids)) for df in (games, stats))

    old_results = build_match_results(
        filter_by_fetch_time(games, end=published_at),
        filter_by_fetch_time(stats, end=published_at),
        targets,
    )
    new_results = build_match_results(games, stats, targets)
    change_kind = when(col("old") == 0, "added").when(col("new") == 0, "removed")
    changes = _count_row_occurrences(old_results, new_results).select(
        change_kind.alias("change_kind"), *RESULT_COLUMNS
    )
    return changes.dropna(subset=["change_kind"])
