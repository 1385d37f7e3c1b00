"""Player reports. Unlike the box scores, they identify players by id and cover all teams."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from courtledger.operators.groups import (
    join_back,
    get_latest_per_key,
    get_top_n_per_group,
)
from courtledger.operators.sequences import (
    max_aggregate,
    find_consecutive_runs,
    with_preceding_aggregates,
    with_rank_counts,
)
from courtledger.schemas import METRICS
from courtledger.workspace import materialize

_CAREER_ORDER = ["game_date", "game_id"]
_DOUBLE_FIGURES_THRESHOLD = 10


def player_games(stats: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Return the latest stat line per game and player id, dropping any with nulls in `having`."""
    stat_lines = get_latest_per_key(
        stats.filter(col("player_id").isNotNull()), ["game_id", "player_id"]
    )
    stat_lines = stat_lines.select(
        "player_id", "game_id", "game_date", "season", "team_id", *METRICS
    )
    return stat_lines.dropna(subset=list(having)) if having else stat_lines


def compute_season_averages(stats: DataFrame) -> DataFrame:
    """Compute game counts, team counts and per-game metric averages by player and season."""
    return (
        player_games(stats, having=["season"])
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("games_listed"),
            count(coalesce(*METRICS)).alias("games_played"),
            count_distinct("team_id").alias("team_count"),
            *[avg(metric).alias(f"avg_{metric}") for metric in METRICS],
        )
    )


def rank_category_leaders(
    stats: DataFrame, teams: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the top players by total per season, league and metric, breaking ties by lowest id."""
    leagues = teams.select(col("id").alias("team_id"), "league").dropna()
    player_team_totals = (
        player_games(stats, having=["season"])
        .groupBy("season", "team_id", "player_id")
        .agg(
            *[F.sum(metric).alias(metric) for metric in METRICS],
            *[count(metric).alias(f"games_{metric}") for metric in METRICS],
        )
    )
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            F.sum(metric).alias("total"),
            F.sum(f"games_{metric}").alias("games"),
        )
        for metric in METRICS
    ]
    totals = (
        player_team_totals.join(leagues, "team_id")
        .groupBy("season", "league", "player_id")
        .agg(array(*metric_structs).alias("tallies"))
        .select("season", "league", "player_id", inline("tallies"))
        .filter(col("games") > 0)
    )
    group_keys = ["season", "league", "metric"]
    return get_top_n_per_group(
        totals, group_keys, [desc("total"), "player_id"], limit
    ).select(*group_keys, "place", "player_id", "total", "games")


def compute_scoring_percentiles(stats: DataFrame) -> DataFrame:
    """Compute each player's exact season rank by points per game and the fraction ranked lower."""
    scorers = materialize(
        player_games(stats, having=["season", "pts"])
        .groupBy("season", "player_id")
        .agg(count("*").alias("games"), avg("pts").alias("avg_pts"))
    )
    player_counts = scorers.groupBy("season").agg(count("*").alias("players"))
    players_below = col("players") - col("higher") - col("equal")
    return join_back(
        with_rank_counts(scorers, ["season"], "avg_pts"), player_counts, ["season"]
    ).select(
        *scorers.columns,
        (col("higher") + 1).alias("place"),
        (players_below / col("players")).alias("share_below"),
    )


def find_career_highs(stats: DataFrame) -> DataFrame:
    """Find every game in which a player beat their previous best in a metric, excluding debuts."""
    stat_lines = player_games(stats, having=["game_date"]).select(
        "player_id", *_CAREER_ORDER, *METRICS
    )
    previous_bests = {
        f"best_{metric}": max_aggregate(col(metric)) for metric in METRICS
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            "game_date",
            col(metric).alias("amount"),
            col(f"best_{metric}").alias("previous_best"),
        )
        for metric in METRICS
    ]
    return (
        with_preceding_aggregates(
            stat_lines, ["player_id"], _CAREER_ORDER, **previous_bests
        )
        .select("player_id", "game_id", inline(array(*metric_structs)))
        .filter(col("amount") > col("previous_best"))
    )


def find_team_stints(stats: DataFrame) -> DataFrame:
    """Find each player's runs of consecutive games for one team. Rejoining starts a new stint."""
    stat_lines = player_games(stats, having=["game_date"])
    return find_consecutive_runs(
        stat_lines, ["player_id"], _CAREER_ORDER, "team_id"
    ).select(
        "player_id",
        col("run").alias("stint"),
        "team_id",
        col("first.game_date").alias("first_date"),
        col("last.game_date").alias("last_date"),
        col("length").alias("games"),
        col("previous_value").alias("previous_team_id"),
    )


def count_double_figure_games(stats: DataFrame) -> DataFrame:
    """Count each player's double-doubles and triple-doubles per season."""
    double_figure_count = reduce(
        add,
        (
            when(col(metric) >= _DOUBLE_FIGURES_THRESHOLD, 1).otherwise(0)
            for metric in METRICS
        ),
    )
    return (
        player_games(stats, having=["season"])
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("games"),
            count_if(double_figure_count >= 2).alias("double_doubles"),
            count_if(double_figure_count >= 3).alias("triple_doubles"),
        )
        .filter(col("double_doubles") > 0)
    )
