"""Adjusted plus-minus: a player's effect on the margin, controlling for teammates and opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, when

from courtledger.models.ratings import BASE_RATING
from courtledger.operators.groups import join_back, get_latest_per_key
from courtledger.operators.ridge import solve_ridge
from courtledger.plans.games import get_team_games
from courtledger.sources.deliveries import GAME_TEAM_KEYS
from courtledger.workspace import spool

PLAYERS_ON_COURT = 5
RIDGE_PENALTY = 10

_MINUTES_PATTERN = r"\A([0-9]{2}):([0-9]{2})\z"


def compute_adjusted_plus_minus(
    games: DataFrame, stats: DataFrame, **solver_options: float
) -> DataFrame:
    """Compute each player's season rating (100 plus their effect) and the number of `games` used.

    The home margin is modelled as home advantage plus the home players' effects minus the
    visitors' effects, each weighted by playing time. Effects are estimated by ridge regression
    over decided games in which both teams have stat lines with playing time.
    """
    time_shares = spool(_compute_playing_time_shares(games, stats))
    equation_exprs = "season AS problem", "game_id AS equation", "home_margin AS target"
    player_terms = time_shares.selectExpr(
        *equation_exprs,
        "player_id AS unknown",
        "share AS weight",
        f"{RIDGE_PENALTY} AS penalty",
        "team_id AS neighborhood",
    )
    # Home advantage is the intercept, represented by a null player ID.
    intercept_terms = time_shares.selectExpr(
        *equation_exprs, "1D AS weight", "0 AS penalty"
    ).distinct()
    solution = solve_ridge(
        player_terms.unionByName(intercept_terms, allowMissingColumns=True),
        **solver_options,
    )
    effects = solution.toDF("season", "player_id", "games", "rating").dropna(
        subset=["player_id"]
    )
    return effects.withColumn("rating", BASE_RATING + col("rating"))


def _compute_playing_time_shares(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Return eligible stat lines with a playing time `share`, summing to 5 at home and -5 away."""
    minutes, seconds = (
        regexp_extract("time_played", _MINUTES_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    stat_lines = get_latest_per_key(
        stats.filter(isnotnull("player_id")), ["game_id", "player_id"]
    )
    stat_lines = stat_lines.select(
        *GAME_TEAM_KEYS, "player_id", (60 * minutes + seconds).alias("seconds")
    )
    stat_lines = spool(stat_lines.filter("seconds > 0"))

    team_seconds = stat_lines.groupBy(GAME_TEAM_KEYS).agg(
        F.sum("seconds").alias("team_seconds")
    )
    team_games = get_team_games(games).join(team_seconds, GAME_TEAM_KEYS)
    eligible_games = team_games.selectExpr(
        "*", "count(*) OVER (PARTITION BY game_id) AS sides"
    ).filter("sides = 2")
    sign = when(col("is_home"), 1).otherwise(-1)
    return join_back(stat_lines, eligible_games, GAME_TEAM_KEYS).select(
        "season",
        *GAME_TEAM_KEYS,
        "player_id",
        (sign * col("margin")).alias("home_margin"),
        (sign * PLAYERS_ON_COURT * col("seconds") / col("team_seconds")).alias("share"),
    )
