"""Select full records from the typed tables for one season and a set of teams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    sort_array,
)

from courtledger.operators.groups import get_latest_per_key, semi_join
from courtledger.operators.sequences import with_preceding_aggregates

# The API accepts up to five games per stats request.
GAMES_PER_CALL = 5


def select_season_games(games: DataFrame, teams: DataFrame, season: int) -> DataFrame:
    """Return the latest record of each `season` game, once per participating team in `teams`."""
    season_games = get_latest_per_key(games, ["id"], version="fetched_at").filter(
        col("season") == season
    )
    team_ids = array_distinct(array("home_team_id", "visitor_team_id"))
    return semi_join(
        season_games.withColumn("team_id", explode(team_ids)), teams.select("team_id")
    )


def select_team_stats(player_stats: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return all stat line deliveries for the (game, team) pairs in `team_games`."""
    return semi_join(
        player_stats, team_games.select(col("id").alias("game_id"), "team_id")
    )


def with_batch_number(team_games: DataFrame) -> DataFrame:
    """Add a 1-based `batch` column that groups each team's games into requests by `game_id`."""
    batch = ceil(col("position") / GAMES_PER_CALL).alias("batch")
    return with_preceding_aggregates(team_games, ["team_id"], ["game_id"]).select(
        *team_games.columns, batch
    )


def plan_stats_calls(team_games: DataFrame) -> DataFrame:
    """Return one row per stats request needed for `team_games`, with comma-separated `game_ids`."""
    game_ids = sort_array(collect_list("game_id")).cast("array<string>")
    return (
        with_batch_number(team_games.select("team_id", col("id").alias("game_id")))
        .groupBy("team_id", "batch")
        .agg(count("*").alias("games"), array_join(game_ids, ",").alias("game_ids"))
    )
