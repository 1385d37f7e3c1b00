"""Season pipeline: select each target team's season, land it as JSON, and publish the results."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from courtledger.errors import describe_violations
from courtledger.jobs.publishing import Outputs, publish
from courtledger.operators.groups import GroupingStrategy
from courtledger.plans.results import build_match_results
from courtledger.plans.selection import select_team_stats, select_season_games
from courtledger.plans.targets import (
    UNKNOWN_TARGETS_MESSAGE,
    get_matched_targets,
    resolve_targets,
    get_unmatched_targets,
)
from courtledger.schemas import FEED_SCHEMAS
from courtledger.session import run_concurrently
from courtledger.sinks.parquet import write_table
from courtledger.sinks.team_landing import (
    add_order_field,
    read_landing,
    to_api_json,
    write_landing,
)
from courtledger.sources.deliveries import (
    GAMES,
    STATS,
    GAME_TEAM_KEYS,
    flatten_game_deliveries,
    flatten_stat_deliveries,
)
from courtledger.sources.feed import Feed
from courtledger.workspace import spool

_log = logging.getLogger(__name__)


def _land_and_read_back(
    df: DataFrame, table_name: str, kind: str, teams: DataFrame, landing: str
) -> DataFrame:
    schema = FEED_SCHEMAS[table_name]
    endpoint = lit(kind).alias("endpoint")
    record = add_order_field(to_api_json(schema), unix_micros("fetched_at"), col("id"))
    records = df.select(endpoint, "team_id", record.alias("record"))
    write_landing(records, teams.select(endpoint, "team_id"), landing)
    return read_landing(teams, landing, kind, schema)


def land_games(team_games: DataFrame, teams: DataFrame, landing: str) -> DataFrame:
    """Overwrite the game records for `teams` in `landing/games` and read them back."""
    return _land_and_read_back(team_games, "games", GAMES, teams, landing)


def land_stats(team_stats: DataFrame, teams: DataFrame, landing: str) -> DataFrame:
    """Overwrite the stat records for `teams` in `landing/stats` and read them back."""
    return _land_and_read_back(team_stats, "player_stats", STATS, teams, landing)


def run_season(
    feed: Feed,
    season: int,
    targets: DataFrame,
    landing: str,
    outputs: Outputs,
    strict: bool = False,
) -> DataFrame:
    """Run all stages for `season` and return the stored results.

    Unmatched target names are logged and written to `landing/unknown_targets`, or fail the job in
    `strict` mode. Every stage overwrites its output, so an interrupted job is safe to rerun.
    """
    resolved_targets = resolve_targets(targets, feed.table("teams"), strict)
    unmatched_targets = write_table(
        get_unmatched_targets(resolved_targets), f"{landing}/unknown_targets"
    )
    if message := describe_violations(unmatched_targets, UNKNOWN_TARGETS_MESSAGE):
        _log.warning(message)

    teams = spool(get_matched_targets(resolved_targets))
    team_games = spool(select_season_games(feed.table("games"), teams, season))
    team_stats = select_team_stats(feed.table("player_stats"), team_games)
    # Measure box score group sizes on the source table so the landed JSON is parsed only once.
    games, stats, grouping = run_concurrently(
        feed.spark,
        [
            partial(land_games, team_games, teams, landing),
            partial(land_stats, team_stats, teams, landing),
            partial(GroupingStrategy.measure, team_stats, GAME_TEAM_KEYS),
        ],
    )
    stats = grouping.gather(flatten_stat_deliveries(stats))
    return publish(
        build_match_results(flatten_game_deliveries(games), stats, targets), outputs
    )
