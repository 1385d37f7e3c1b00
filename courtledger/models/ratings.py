"""Team ratings from decided games, and the schedule components within which they are comparable.

Games are pre-aggregated by team pair, so iteration cost does not depend on how often two teams met.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead, trunc

from courtledger.operators.components import find_connected_components
from courtledger.operators.groups import join_back
from courtledger.plans.games import get_team_games
from courtledger.workspace import AppendableSpool, spool

BASE_RATING = 100
OPPONENT_WEIGHT = 0.7

ELO_START = 1500.0
ELO_SCALE = 400
ELO_GAME_FACTOR = 20
ELO_MONTH_FACTOR = 700

_TEAM_SEASON_KEYS = ["season", "team_id"]
_TEAM_MONTH_KEYS = ["team_id", "month_start"]
_CONVERGENCE_CHECK_INTERVAL = 10
_MEETINGS_PER_TASK = 200_000


def find_schedule_components(games: DataFrame) -> DataFrame:
    """Assign each team to its connected component in each season's schedule graph."""
    edges = get_team_games(games).select("season", "team_id", "opponent_id")
    components = find_connected_components(
        edges.toDF("season", "node", "neighbor"), ["season"]
    )
    return components.select("season", "node", "component", "size").toDF(
        *_TEAM_SEASON_KEYS, "group_id", "group_size"
    )


def compute_strength_ratings(games: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Rate teams per season as 100 plus strength (mean margin + 0.7 * mean opponent strength).

    The system is solved by Chebyshev iteration, which needs well under half the steps of
    fixed-point iteration. It stops once the error bound is within `tolerance` times the largest
    rating. Broadcast joins are avoided because every table grows with the number of teams and
    would be rebroadcast on each iteration.
    """
    head_to_head = spool(
        get_team_games(games)
        .groupBy(*_TEAM_SEASON_KEYS, "opponent_id")
        .agg(count("*").alias("meetings"), F.sum("margin").alias("margin"))
    )
    teams = spool(
        head_to_head.groupBy(*_TEAM_SEASON_KEYS).agg(
            F.sum("meetings").alias("games"),
            (F.sum("margin") / F.sum("meetings")).alias("avg_margin"),
        )
    )
    terms = spool(_build_equation_terms(head_to_head, teams))
    state = teams.selectExpr(
        *_TEAM_SEASON_KEYS, "avg_margin AS strength", "0D AS previous"
    )
    weights = _generate_chebyshev_weights(OPPONENT_WEIGHT)
    while True:
        for weight in islice(weights, _CONVERGENCE_CHECK_INTERVAL):
            state = _update_strengths(state, terms, weight)
        state = spool(state)
        residual, max_strength = state.selectExpr(
            "max(abs(residual))", "max(abs(previous))"
        ).first()
        if not residual or residual / (1 - OPPONENT_WEIGHT) <= tolerance * (
            BASE_RATING + max_strength
        ):
            rating = (BASE_RATING + col("previous")).alias("rating")
            return teams.join(
                state.select(*_TEAM_SEASON_KEYS, rating).hint("merge"),
                _TEAM_SEASON_KEYS,
            )


def _build_equation_terms(head_to_head: DataFrame, teams: DataFrame) -> DataFrame:
    """Build one term per team-opponent pair, plus a self term holding each team's mean margin."""
    opponent_terms = join_back(
        head_to_head, teams.hint("merge"), _TEAM_SEASON_KEYS
    ).selectExpr(
        *_TEAM_SEASON_KEYS,
        "opponent_id AS source_id",
        f"meetings / games * {OPPONENT_WEIGHT} AS share",
    )
    self_terms = teams.selectExpr(
        *_TEAM_SEASON_KEYS, "team_id AS source_id", "avg_margin"
    )
    return opponent_terms.unionByName(self_terms, allowMissingColumns=True)


def _generate_chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _update_strengths(state: DataFrame, terms: DataFrame, weight: float) -> DataFrame:
    """Run one iteration, returning the new `strength` plus the `previous` value and its `residual`."""
    sources = state.selectExpr("season", "team_id AS source_id", "strength", "previous")
    return (
        join_back(terms, sources.hint("merge"), ["season", "source_id"])
        .groupBy(*_TEAM_SEASON_KEYS)
        .agg(
            expr("max(avg_margin) + sum(share * strength) AS substituted"),
            expr("max(strength) FILTER (WHERE source_id = team_id) AS latest"),
            expr("max(previous) FILTER (WHERE source_id = team_id) AS older"),
        )
        .selectExpr(
            *_TEAM_SEASON_KEYS,
            f"older + {weight}D * (substituted - older) AS strength",
            "latest AS previous",
            "substituted - latest AS residual",
        )
    )


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every calendar month in which it played.

    All games in a month use the start-of-month ratings, so each month is one parallel step. A step
    appends one row per active team, tagged with the next month in which the team plays. Ratings
    therefore carry over inactive months and seasons without being rewritten.
    """
    head_to_head = spool(
        get_team_games(games)
        .groupBy(
            trunc("game_date", "month").alias("month_start"), "team_id", "opponent_id"
        )
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    next_month = lead("month_start").over(
        Window.partitionBy("team_id").orderBy("month_start")
    )
    team_months = (
        head_to_head.select(*_TEAM_MONTH_KEYS)
        .distinct()
        .withColumn("next_month", next_month)
    )
    head_to_head = spool(
        join_back(head_to_head, team_months, _TEAM_MONTH_KEYS).orderBy(
            *head_to_head.columns[:3]
        )
    )

    schema_template = head_to_head.selectExpr(
        *_TEAM_MONTH_KEYS, "next_month", "games", "0D AS rating"
    )
    ratings = AppendableSpool(games.sparkSession, schema_template.schema)
    for month, row_count in sorted(
        head_to_head.groupBy("month_start").count().collect()
    ):
        month_results = head_to_head.filter(col("month_start") == month)
        prior_ratings = ratings.read().filter(col("next_month") == month)
        ratings.add(
            _update_elo_ratings(
                prior_ratings,
                month_results.coalesce(math.ceil(row_count / _MEETINGS_PER_TASK)),
            )
        )
    return ratings.read().drop("next_month")


def _update_elo_ratings(
    prior_ratings: DataFrame, month_results: DataFrame
) -> DataFrame:
    """Apply one month's results. Teams missing from `prior_ratings` start at `ELO_START`."""
    joined = month_results
    # Use the same projection for both joins so that Spark reuses the ratings exchange.
    for join_key, name in (("team_id", "own"), ("opponent_id", "opposing")):
        ratings = prior_ratings.selectExpr(f"team_id AS {name}_id", f"rating AS {name}")
        joined = joined.join(ratings, col(join_key) == col(f"{name}_id"), "left")
    team_elo, opponent_elo = (
        f"coalesce({name}, {ELO_START}D)" for name in ("own", "opposing")
    )
    wins_above_expected = f"sum(wins - games / (1 + pow(10, ({opponent_elo} - {team_elo}) / {ELO_SCALE})))"
    k_factor = f"least({ELO_GAME_FACTOR}, {ELO_MONTH_FACTOR} / sum(games))"
    return joined.groupBy(*_TEAM_MONTH_KEYS, "next_month").agg(
        expr("sum(games) AS games"),
        expr(f"max({team_elo}) + {k_factor} * {wins_above_expected} AS rating"),
    )
