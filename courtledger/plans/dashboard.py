"""Dashboard metrics computed from the match results.

Leaders with a null or empty name are excluded from all leaderboards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from courtledger.functions.arithmetic import mean_to_tenths
from courtledger.functions.names import is_blank
from courtledger.functions.rules import first_matching_rule
from courtledger.operators.groups import join_back, get_top_n_per_group, get_top_n
from courtledger.plans.box_scores import unpivot_leaders
from courtledger.workspace import spool

IMPACT_COLUMNS = {
    "pts": "scoring",
    "reb": "rebounding",
    "ast": "assists",
    "blk": "blocks",
}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_TEAM_MEASURES = {
    "points": "game_points",
    "reb": "total_reb",
    "ast": "total_ast",
    "blk": "total_blk",
}
_WHISKER_IQR_MULTIPLIER = 1.5


def compute_team_averages(results: DataFrame) -> DataFrame:
    """Compute each team's mean points, rebounds, assists and blocks per game, to one decimal."""
    return results.groupBy("team_name").agg(
        *[
            mean_to_tenths(col(column)).alias(f"avg_{name}")
            for name, column in _TEAM_MEASURES.items()
        ]
    )


def _count_scoring_leads(results: DataFrame, *keys: str) -> DataFrame:
    with_scorer = results.filter(~is_blank(col("best_scorer")))
    return with_scorer.groupBy(*keys, "best_scorer").agg(count("*").alias("games"))


def rank_best_scorers(results: DataFrame, limit: int = 5) -> DataFrame:
    """Return the players who were most often their team's best scorer, breaking ties by name."""
    return get_top_n(
        _count_scoring_leads(results), [desc("games"), "best_scorer"], limit
    )


def rank_best_scorers_by_team(results: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent best scorers per team and season. Requires a `season` column."""
    keys = ["season", "team_id"]
    ranked = get_top_n_per_group(
        _count_scoring_leads(results, *keys),
        keys,
        [desc("games"), "best_scorer"],
        limit,
    )
    return ranked.select(*keys, "place", "best_scorer", "games")


def count_leads_by_metric(leaders: DataFrame) -> DataFrame:
    """Count how often each player led each metric, given any DataFrame with the four leader columns."""
    metric_counts = [
        count_if(col("metric") == metric).alias(name)
        for metric, name in IMPACT_COLUMNS.items()
    ]
    return (
        unpivot_leaders(leaders)
        .groupBy("player")
        .agg(*metric_counts, count("*").alias("total"))
    )


def rank_players_by_impact(results: DataFrame, limit: int = 8) -> DataFrame:
    """Return the players with the most leads across all four metrics, breaking ties by name."""
    return get_top_n(count_leads_by_metric(results), [desc("total"), "player"], limit)


def _drop_null_scores(results: DataFrame) -> DataFrame:
    return results.filter(col("game_points").isNotNull())


def _build_score_histogram(results: DataFrame) -> DataFrame:
    """Count `games` per team and score, with the cumulative count `at_most` and total `all_games`.

    Only distinct scores are sorted, and there are few of them however many games a team has.
    """
    team_window = Window.partitionBy("team_name")
    game_count = F.sum("games")
    return (
        _drop_null_scores(results)
        .groupBy("team_name", "game_points")
        .agg(count("*").alias("games"))
        .withColumn("at_most", game_count.over(team_window.orderBy("game_points")))
        .withColumn("all_games", game_count.over(team_window))
    )


def _interpolate_quantile(probability: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from the score histogram.

    Each game occupies a unit interval in sorted order. Scores are weighted by their overlap with
    the unit interval that starts at the quantile's fractional rank.
    """
    rank = probability * (col("all_games") - 1)
    cumulative_count = col("at_most")
    overlap = least(cumulative_count, rank + 1) - greatest(
        cumulative_count - col("games"), rank
    )
    return F.sum(when(overlap > 0, overlap * col("game_points")))


def _classify_outlier() -> Column:
    """Return 'low' or 'high' for points outside the IQR fences, otherwise null."""
    points = col("game_points")
    fence_offset = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return first_matching_rule(
        {
            "low": points < col("q1") - fence_offset,
            "high": points > col("q3") + fence_offset,
        }
    )


def compute_box_plot_stats(results: DataFrame) -> DataFrame:
    """Compute each team's exact, linearly interpolated points quartiles, whiskers and outlier count."""
    team_window = Window.partitionBy("team_name")
    is_outlier = _classify_outlier().isNotNull()
    inlier_points = when(~is_outlier, col("game_points"))
    return (
        _build_score_histogram(results)
        .withColumns(
            {
                name: _interpolate_quantile(probability).over(team_window)
                for name, probability in QUARTILES.items()
            }
        )
        .groupBy("team_name", *QUARTILES)
        .agg(
            F.sum("games").alias("games"),
            F.min(inlier_points).alias("whisker_low"),
            F.max(inlier_points).alias("whisker_high"),
            F.sum(when(is_outlier, col("games")).otherwise(0)).alias("n_outliers"),
        )
        .select(
            "team_name",
            "games",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )


def find_outlier_games(results: DataFrame) -> DataFrame:
    """Return the results whose points lie beyond the whiskers of their team's box plot."""
    scores = spool(
        _drop_null_scores(results).select("team_name", "match_id", "game_points")
    )
    quartiles = [
        _interpolate_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    team_quartiles = _build_score_histogram(scores).groupBy("team_name").agg(*quartiles)
    return (
        join_back(scores, team_quartiles, ["team_name"])
        .select(*scores.columns, _classify_outlier().alias("direction"))
        .filter(col("direction").isNotNull())
    )


def approximate_quartiles(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each team's points quartiles with a mergeable sketch (relative rank error 1/`accuracy`)."""
    quartiles = percentile_approx("game_points", list(QUARTILES.values()), accuracy)
    quartile_cols = [
        quartiles[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        _drop_null_scores(results)
        .groupBy("team_name")
        .agg(count("*").alias("games"), *quartile_cols)
    )


def build_season_rollup(results: DataFrame) -> DataFrame:
    """Compute totals by team and season, by team, by season and overall. Requires a `season` column."""
    team_seasons = results.groupBy("team_name", "season").agg(
        count("*").alias("games"),
        count("game_points").alias("scored_games"),
        *[F.sum(column).alias(name) for name, column in _TEAM_MEASURES.items()],
    )
    totals = [
        coalesce(F.sum("games"), lit(0)).alias("games"),
        *[F.sum(name).alias(name) for name in _TEAM_MEASURES],
        try_divide(F.sum("points"), F.sum("scored_games")).alias("avg_points"),
    ]
    grain = first_matching_rule(
        {"team": grouping("season") == 1, "season": grouping("team_name") == 1},
        otherwise="team_season",
    )
    subtotals = team_seasons.groupingSets(
        [["team_name", "season"], ["team_name"], ["season"]], "team_name", "season"
    ).agg(grain.alias("grain"), *totals)
    # Unlike an empty grouping set, a global aggregate still returns a row for empty input.
    grand_total = team_seasons.agg(lit("all").alias("grain"), *totals)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "team_name", "season", "games", *_TEAM_MEASURES, "avg_points"
    )
