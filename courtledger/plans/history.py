"""SCD Type 2 history of the match results: every version with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from courtledger.operators.groups import (
    GroupingStrategy,
    join_back,
    get_latest_per_key,
    semi_join,
    not_matching,
)
from courtledger.operators.intervals import (
    VALIDITY_COLUMNS,
    aggregate_over_intervals,
    merge_adjacent_intervals,
    with_valid_to,
    join_overlapping_intervals,
)
from courtledger.operators.sequences import MergeableAggregate, max_aggregate, total
from courtledger.plans.box_scores import (
    TEAM_GAME_KEYS,
    resolve_leader_names,
    leader_sort_key,
)
from courtledger.plans.games import unpivot_game_sides
from courtledger.plans.results import RESULT_COLUMNS
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import LEADER_COLUMNS, METRICS, SIDES, TOTAL_COLUMNS
from courtledger.workspace import spool

# A game with more deliveries than this is treated as skewed and split across tasks.
_FEW_DELIVERIES = 1000


def build_results_history(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row per distinct result and contiguous validity interval [`valid_from`, `valid_to`).

    The results at a point in time reflect the deliveries fetched by then. A delivery that changes
    nothing does not close an interval, and `valid_to` is null for current rows.
    """
    column_renames = {"game_id": "match_id", "fetched_at": "valid_from"}
    games, stats = (df.withColumnsRenamed(column_renames) for df in (games, stats))
    delivery_counts = (
        games.select("match_id")
        .union(stats.select("match_id"))
        .groupBy("match_id")
        .count()
    )
    skewed_keys = spool(
        delivery_counts.filter(col("count") > _FEW_DELIVERIES).select("match_id")
    )
    history = _build_balanced_history(
        not_matching(games, skewed_keys), not_matching(stats, skewed_keys), targets
    )
    if skewed_keys.isEmpty():
        return history
    games, stats = (spool(semi_join(df, skewed_keys)) for df in (games, stats))
    return history.union(_build_skewed_history(games, stats, targets))


def get_results_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct result rows that were valid at `as_of`, using only the history."""
    is_expired = coalesce(col("valid_to") <= as_of, lit(False))
    return history.filter((col("valid_from") <= as_of) & ~is_expired).drop(
        *VALIDITY_COLUMNS
    )


def _build_balanced_history(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build the history of non-skewed games, shuffling stat lines once and only box scores afterwards."""
    lines = _build_line_intervals(stats, targets, few=True)
    states = aggregate_over_intervals(
        lines, TEAM_GAME_KEYS, ["team_name"], few=True, **_build_box_score_aggregates()
    )
    box_scores = resolve_leader_names(states, [*TEAM_GAME_KEYS, "valid_from"])
    scores = _build_score_intervals(games, targets, few=True).drop("side").distinct()
    results = join_overlapping_intervals(box_scores, scores, TEAM_GAME_KEYS).select(
        *RESULT_COLUMNS, *VALIDITY_COLUMNS
    )
    return merge_adjacent_intervals(results.repartition(*TEAM_GAME_KEYS), few=True)


def _build_skewed_history(
    games: DataFrame, stats: DataFrame, targets: DataFrame
) -> DataFrame:
    scores = _build_score_intervals(games, targets)
    lines = _build_line_intervals(stats, targets)
    # Scores group by side and stat lines by team name, so one pass splits both into the same intervals.
    states = spool(
        aggregate_over_intervals(
            spool(scores.unionByName(lines, allowMissingColumns=True)),
            TEAM_GAME_KEYS,
            ["side", "team_name"],
            game_points=max_aggregate(col("game_points")),
            **_build_box_score_aggregates(),
        )
    )
    interval_keys = [*TEAM_GAME_KEYS, "valid_from"]
    box_scores = resolve_leader_names(
        states.filter(isnull("side")).drop("game_points"), interval_keys
    )
    points = (
        states.filter(isnotnull("side"))
        .select(*interval_keys, "game_points")
        .distinct()
    )
    return merge_adjacent_intervals(
        join_back(box_scores, points, interval_keys).select(
            *RESULT_COLUMNS, *VALIDITY_COLUMNS
        )
    )


def _build_box_score_aggregates() -> dict[str, MergeableAggregate]:
    return {
        **{name: total(col(metric)) for metric, name in TOTAL_COLUMNS.items()},
        **{
            name: MergeableAggregate(F.min, leader_sort_key(metric))
            for metric, name in LEADER_COLUMNS.items()
        },
    }


def _build_score_intervals(
    games: DataFrame, targets: DataFrame, few: bool = False
) -> DataFrame:
    fields = [
        f"{side}_team_{field}" for side in SIDES for field in ("id", "name", "score")
    ]
    states = games.select("match_id", "valid_from", *fields)
    states = with_valid_to(
        GroupingStrategy(["match_id"], few).gather(states).distinct(), ["match_id"], few
    )
    sides = unpivot_game_sides(
        states, team_name="name", team_id="id", game_points="score"
    )
    return filter_to_targets(sides, targets).select(
        *TEAM_GAME_KEYS, "side", "game_points", *VALIDITY_COLUMNS
    )


def _build_line_intervals(
    stats: DataFrame, targets: DataFrame, few: bool = False
) -> DataFrame:
    line_keys = [*TEAM_GAME_KEYS, "player"]
    lines = GroupingStrategy(TEAM_GAME_KEYS, few).gather(
        filter_to_targets(stats, targets)
    )
    versions = get_latest_per_key(lines, [*line_keys, "valid_from"])
    return with_valid_to(
        versions.select(*line_keys, "team_name", *METRICS, "valid_from"), line_keys, few
    )
