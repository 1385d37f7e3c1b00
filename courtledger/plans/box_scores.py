"""Aggregate stat deliveries into each team's totals and leading players per game.

Players are identified by name, the only player identifier in the results. Every step pre-aggregates
before the shuffle, so neither heavy duplication nor an oversized game overloads a single task.
Deliveries that are already partitioned by game and team are not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from courtledger.functions.names import is_blank
from courtledger.operators.groups import GroupingStrategy, get_latest_per_key
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import LEADER_COLUMNS, METRICS, TOTAL_COLUMNS
from courtledger.sources.deliveries import GAME_TEAM_KEYS

TEAM_GAME_KEYS = ["match_id", "team_id"]


def get_latest_lines(stats: DataFrame) -> DataFrame:
    """Return the latest stat line per game, team and player name."""
    lines = get_latest_per_key(
        stats.withColumnRenamed("game_id", "match_id"), [*TEAM_GAME_KEYS, "player"]
    )
    return lines.select(*TEAM_GAME_KEYS, "player", "team_name", *METRICS)


def get_latest_target_lines(stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target teams' latest stat line per game, team and player name.

    Filtering before deduplication shrinks the shuffle and prevents a later delivery with a misspelt
    team name from superseding a valid line.
    """
    return get_latest_lines(filter_to_targets(stats, targets))


def leader_sort_key(metric: str) -> Column:
    """Build a key that sorts by `metric` descending, then by `player`; null if the metric is null."""
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    sort_key = struct(bitwise_not(metric).alias("reversed"), "player")
    return when(col(metric).isNotNull(), sort_key)


def _min_leader_sort_key(metric: str) -> Column:
    return F.min(leader_sort_key(metric))


def aggregate_box_scores(lines: DataFrame) -> DataFrame:
    """Compute totals, leaders and `line_count` per game, team and team name.

    Totals ignore nulls and are null if all values are null. If a team was delivered under multiple
    names in one game, only a name whose lines include the team-wide maximum has a leader.
    """
    totals_by_name = lines.groupBy(*TEAM_GAME_KEYS, "team_name").agg(
        *[
            F.sum(metric).alias(total_col)
            for metric, total_col in TOTAL_COLUMNS.items()
        ],
        *[
            _min_leader_sort_key(metric).alias(leader_col)
            for metric, leader_col in LEADER_COLUMNS.items()
        ],
        count("*").alias("line_count"),
    )
    return resolve_leader_names(totals_by_name, TEAM_GAME_KEYS)


def aggregate_target_box_scores(
    stats: DataFrame, targets: DataFrame, aggregate_first: bool = False
) -> DataFrame:
    """Aggregate the target teams' latest stat lines into box scores.

    A target list that is too large to broadcast forces a shuffle by team name. For lines already
    partitioned by game, `aggregate_first` avoids this by filtering the box scores instead. Only
    teams with multiple names in one game must still be filtered before aggregation.
    """
    if not aggregate_first:
        return aggregate_box_scores(get_latest_target_lines(stats, targets))
    name_bounds = {
        "least_name": F.min("team_name"),
        "greatest_name": F.max("team_name"),
    }
    annotated = GroupingStrategy(GAME_TEAM_KEYS, balanced=True).annotate(
        stats.dropna(subset=["team_name"]), name_bounds
    )
    has_one_name = col("least_name") == col("greatest_name")
    single_name_scores = filter_to_targets(
        aggregate_box_scores(get_latest_lines(annotated.filter(has_one_name))), targets
    )
    return single_name_scores.unionByName(
        aggregate_box_scores(
            get_latest_target_lines(annotated.filter(~has_one_name), targets)
        )
    )


def resolve_leader_names(
    totals_by_name: DataFrame, team_keys: Sequence[str]
) -> DataFrame:
    """Replace each leader sort key with its player, or null unless it has the top value per `team_keys`."""

    def resolve_leader(sort_key: Column) -> Column:
        team_best = F.min(sort_key["reversed"]).over(Window.partitionBy(*team_keys))
        return when(sort_key["reversed"] == team_best, sort_key["player"])

    return totals_by_name.withColumns(
        {name: resolve_leader(col(name)) for name in LEADER_COLUMNS.values()}
    )


def find_team_leaders(lines: DataFrame) -> DataFrame:
    """Return the four metric leaders per game and team, regardless of the delivered team name."""
    return lines.groupBy(*TEAM_GAME_KEYS).agg(
        *[
            _min_leader_sort_key(metric)["player"].alias(leader_col)
            for metric, leader_col in LEADER_COLUMNS.items()
        ]
    )


def unpivot_leaders(leaders: DataFrame) -> DataFrame:
    """Unpivot the four leader columns into (`metric`, `player`) rows, dropping blank player names."""
    leader_structs = [
        struct(lit(metric).alias("metric"), col(leader_col).alias("player"))
        for metric, leader_col in LEADER_COLUMNS.items()
    ]
    return leaders.select(inline(array(*leader_structs))).filter(
        ~is_blank(col("player"))
    )


def with_team_maxima(lines: DataFrame, balanced: bool = False) -> DataFrame:
    """Add the team's per-game maximum of each metric to every stat line.

    Set `balanced` if the lines of each game and team are known to fit in a single task.
    """
    maxima = {f"max_{metric}": F.max(metric) for metric in METRICS}
    return GroupingStrategy(TEAM_GAME_KEYS, balanced).annotate(
        lines.drop("team_name"), maxima
    )


def find_leaders_with_ties(lines: DataFrame, balanced: bool = False) -> DataFrame:
    """Return every player with the team's per-game maximum of a metric, and the number of co-leaders."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            "player",
            when(col(metric) == col(f"max_{metric}"), col(metric)).alias("amount"),
        )
        for metric in METRICS
    ]
    unpivoted = with_team_maxima(lines, balanced).select(
        *TEAM_GAME_KEYS, inline(array(*metric_structs))
    )
    leaders = unpivoted.dropna(subset=["amount"])
    return GroupingStrategy([*TEAM_GAME_KEYS, "metric"], balanced).annotate(
        leaders, {"co_leaders": count("*")}
    )
