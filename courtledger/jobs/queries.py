"""Batch jobs exposed as built-in queries over a feed directory.

Each job writes under `output` (a new temporary directory by default) and returns the stored data.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtledger.jobs.extraction import land_responses, publish_results_from_responses
from courtledger.jobs.landing import flatten_files, publish_results_from_files
from courtledger.jobs.season import land_games, land_stats, run_season
from courtledger.jobs.upkeep import ResultStore, SeasonStore, build_increment
from courtledger.plans.history import build_results_history
from courtledger.plans.queries import PUBLISHED_AT, SEASON, match_box
from courtledger.plans.results import filter_by_fetch_time
from courtledger.plans.selection import select_team_stats, select_season_games
from courtledger.plans.targets import get_matched_targets, resolve_targets
from courtledger.schemas import METRICS
from courtledger.session import parses_json
from courtledger.sinks.database import DatabaseConfig, read_results
from courtledger.sinks.parquet import write_table
from courtledger.sources.deliveries import GAME_TEAM_KEYS
from courtledger.sources.feed import Feed
from courtledger.sources.folder import read_folder
from courtledger.sources.landing import extract_game_records, extract_stat_records
from courtledger.workspace import resolve_output_folder, spool

INCREMENT_ENDS = (PUBLISHED_AT, datetime(2024, 7, 1, tzinfo=UTC))


def _load_target_teams(feed: Feed) -> DataFrame:
    return spool(
        get_matched_targets(resolve_targets(feed.targets(), feed.table("teams")))
    )


def season_team_games(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Land each target team's games for one season as JSON and read them back."""
    feed = Feed(spark, data_dir)
    teams = _load_target_teams(feed)
    team_games = spool(select_season_games(feed.table("games"), teams, season))
    landed_df = land_games(team_games, teams, resolve_output_folder(spark, output))
    return (
        landed_df.withColumnRenamed("id", "game_id")
        .join(teams, "team_id")
        .select(
            "team_id", "team_name", "game_id", "home_team_score", "visitor_team_score"
        )
    )


def stats_for_games(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Land each target team's own stat lines for one season as JSON and read them back."""
    feed = Feed(spark, data_dir)
    teams = _load_target_teams(feed)
    team_games = spool(
        select_season_games(feed.table("games"), teams, season).select("id", "team_id")
    )
    team_stats = select_team_stats(feed.table("player_stats"), team_games)
    return land_stats(team_stats, teams, resolve_output_folder(spark, output)).select(
        col("id").alias("stat_id"),
        col("game_id").alias("match_id"),
        "team_id",
        *METRICS,
    )


@parses_json
def responses_landing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the records from each team's response pages and return the manifest."""
    feed = Feed(spark, data_dir)
    requests = feed.table("api_requests")
    responses = feed.table("api_responses")
    return land_responses(requests, responses, resolve_output_folder(spark, output))


@parses_json
def flatten_folder_job(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Flatten every landed JSON file and return its element counts before and after."""
    files = Feed(spark, data_dir).table("landing_files")
    return flatten_files(files, resolve_output_folder(spark, output), strict)


@parses_json
def landed_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the paged game files into a table with one typed row per record."""
    files = Feed(spark, data_dir).table("landing_files")
    return write_table(
        extract_game_records(files),
        f"{resolve_output_folder(spark, output)}/game_records",
    )


@parses_json
def landed_stat_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the paged stat files into a table with one typed row per player stat line."""
    files = Feed(spark, data_dir).table("landing_files")
    return write_table(
        extract_stat_records(files),
        f"{resolve_output_folder(spark, output)}/stat_records",
    )


def results_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    increment_ends: Sequence[datetime] = INCREMENT_ENDS,
) -> DataFrame:
    """Incrementally upsert match results, one fetch time range at a time."""
    feed = Feed(spark, data_dir)
    store = ResultStore(spark, resolve_output_folder(spark, output))
    games = feed.games()
    stats = feed.stats()
    targets = feed.targets()
    for time_range in pairwise([None, *increment_ends, None]):
        increment = build_increment(
            filter_by_fetch_time(games, *time_range),
            filter_by_fetch_time(stats, *time_range),
        )
        store.merge(increment, targets)
    return store.read()


def results_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of the match results with its validity interval (SCD Type 2)."""
    feed = Feed(spark, data_dir)
    history = build_results_history(feed.games(), feed.stats(), feed.targets())
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/results_history"
    )


def season_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: int = SEASON,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Backfill one season of results, first initializing an empty store as of `published_at`."""
    feed = Feed(spark, data_dir)
    store = SeasonStore(
        spark, f"{resolve_output_folder(spark, output)}/results_by_season"
    )
    games = feed.games()
    stats = feed.stats_by(GAME_TEAM_KEYS)
    targets = feed.targets()
    if store.read().isEmpty():
        snapshots = [
            filter_by_fetch_time(df, end=published_at) for df in (games, stats)
        ]
        store.rebuild(*snapshots, targets)
    store.backfill(games, stats, targets, season)
    return store.read()
