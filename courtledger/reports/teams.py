"""Team reports over decided games. Each team's games are ordered by date, then by game id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from courtledger.operators.sequences import (
    max_aggregate,
    find_consecutive_runs,
    total,
    with_preceding_aggregates,
    with_rank_counts,
    with_rolling_aggregates,
)
from courtledger.plans.games import decided_games, get_team_games
from courtledger.reports.players import player_games
from courtledger.schemas import SIDES
from courtledger.workspace import materialize

# Box-score metrics reported alongside a team's official score.
BOX_METRICS = ("reb", "ast", "blk")

_TEAM_SEASON_KEYS = ["season", "team_id"]
_GAME_ORDER = ["game_date", "game_id"]


def build_game_log(games: DataFrame) -> DataFrame:
    """Return each team's games, numbered within the season, with rest days and cumulative wins."""
    team_games = get_team_games(games).drop("postseason", "margin")
    win_flag = col("won").cast("int")
    return with_preceding_aggregates(
        team_games,
        _TEAM_SEASON_KEYS,
        _GAME_ORDER,
        wins=total(win_flag),
        last_date=max_aggregate(col("game_date")),
    ).select(
        "team_id",
        "game_id",
        "season",
        "opponent_id",
        "is_home",
        "points_for",
        "points_against",
        col("position").alias("game_number"),
        (coalesce("wins", lit(0)) + win_flag).alias("wins_so_far"),
        datediff("game_date", "last_date").alias("days_since_last"),
    )


def compute_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank regular-season records by win rate within each season and league. Ties share a rank.

    Teams that are missing from `teams` or have a null league are ranked as one group.
    """
    records = (
        get_team_games(games)
        .filter(~col("postseason").eqNullSafe(True))
        .groupBy(*_TEAM_SEASON_KEYS)
        .agg(
            count_if("won").alias("wins"),
            count_if(~col("won")).alias("losses"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
            (count_if("won") / count("*")).alias("win_share"),
        )
        .join(teams.select(col("id").alias("team_id"), "league"), "team_id", "left")
    )
    return with_rank_counts(
        materialize(records), ["season", "league"], "win_share"
    ).select(
        *_TEAM_SEASON_KEYS,
        "league",
        "wins",
        "losses",
        "points_for",
        "points_against",
        "win_share",
        (col("higher") + 1).cast("int").alias("place"),
    )


def compute_venue_splits(games: DataFrame) -> DataFrame:
    """Compute each team's home and away games, wins and average margin per season."""

    def build_aggregates(venue: str, is_at_venue: Column) -> list[Column]:
        return [
            count_if(is_at_venue).alias(f"{venue}_games"),
            count_if(is_at_venue & col("won")).alias(f"{venue}_wins"),
            avg(when(is_at_venue, col("margin"))).alias(f"{venue}_margin"),
        ]

    is_home = col("is_home")
    per_season = get_team_games(games).groupBy(*_TEAM_SEASON_KEYS)
    return per_season.agg(
        *build_aggregates("home", is_home), *build_aggregates("away", ~is_home)
    )


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time record of each pair of opponents; `team_a` has the lower id."""
    winner = when(col("won"), col("team_a")).otherwise(col("team_b"))
    return (
        get_team_games(games)
        .withColumnsRenamed({"team_id": "team_a", "opponent_id": "team_b"})
        .filter(col("team_a") < col("team_b"))
        .groupBy("team_a", "team_b")
        .agg(
            count("*").alias("games"),
            count_if("won").alias("wins_a"),
            count_if(~col("won")).alias("wins_b"),
            F.sum("points_for").alias("points_a"),
            F.sum("points_against").alias("points_b"),
            F.max("game_date").alias("last_date"),
            max_by(winner, struct(*_GAME_ORDER)).alias("last_winner_id"),
        )
    )


def find_streaks(games: DataFrame) -> DataFrame:
    """Find each team's winning and losing streaks per season; `is_last` marks the latest one."""
    return find_consecutive_runs(
        get_team_games(games), _TEAM_SEASON_KEYS, _GAME_ORDER, "won"
    ).select(
        "team_id",
        col("first.game_id").alias("first_game_id"),
        "season",
        "won",
        col("length").alias("games"),
        col("first.game_date").alias("start_date"),
        col("last.game_date").alias("end_date"),
        isnull("next").alias("is_last"),
    )


def _aggregate_team_totals(stats: DataFrame) -> DataFrame:
    """Sum the box-score metrics per game and team.

    The merge hint prevents a broadcast join, since both sides grow with the number of games.
    """
    per_team = player_games(stats).groupBy("game_id", "team_id")
    return per_team.agg(*[F.sum(metric).alias(metric) for metric in BOX_METRICS]).hint(
        "merge"
    )


def compute_rolling_form(
    games: DataFrame, stats: DataFrame, window_size: int = 10
) -> DataFrame:
    """Compute each team's rolling wins and averages over `window_size` games, across seasons."""
    team_games = (
        get_team_games(games)
        .select("team_id", *_GAME_ORDER, "won", "points_for")
        .join(_aggregate_team_totals(stats), ["game_id", "team_id"], "left")
    )
    aggregates = {
        "games": count("*"),
        "wins": count_if("won"),
        "avg_points": avg("points_for"),
        **{f"avg_{metric}": avg(metric) for metric in BOX_METRICS},
    }
    return with_rolling_aggregates(
        team_games, ["team_id"], _GAME_ORDER, window_size, aggregates
    ).select("team_id", "game_id", *aggregates)


def build_matchups(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row per game with the home team's margin and both teams' box-score totals."""
    margin = col("home_team_score") - col("visitor_team_score")
    return (
        decided_games(games)
        .join(_aggregate_team_totals(stats), "game_id", "left")
        .groupBy("game_id", "home_team_id", "visitor_team_id", margin.alias("margin"))
        .agg(
            *[
                F.sum(
                    when(col("team_id") == col(f"{side}_team_id"), col(metric))
                ).alias(f"{side}_{metric}")
                for side in SIDES
                for metric in BOX_METRICS
            ]
        )
    )
