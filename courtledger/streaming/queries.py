"""Entry points for the streaming queries over a feed folder.

Each query ingests the table files not yet processed into `output` and returns the stored table.
Without `output`, it starts from scratch in a new folder. With `every`, it keeps running at that
trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from courtledger.jobs.upkeep import ResultStore
from courtledger.session import parses_json
from courtledger.sources.deliveries import (
    flatten_game_deliveries,
    flatten_stat_deliveries,
)
from courtledger.sources.feed import Feed
from courtledger.streaming import intake, leaderboard, monitors, results
from courtledger.workspace import resolve_output_folder

# The landing files table stores overwrites of a path under a folder with one of these names.
REFETCH_FOLDERS = ("refetch", "retry")


def _games(feed: Feed) -> DataFrame:
    return flatten_game_deliveries(feed.stream("games"))


def _stats(feed: Feed) -> DataFrame:
    return flatten_stat_deliveries(feed.stream("player_stats"))


@parses_json
def stream_landing_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each record of the landing files exactly once, as the files arrive."""
    files = Feed(spark, data_dir).stream("landing_files")
    records = intake.ingest_files(
        files, resolve_output_folder(spark, output), every
    ).drain()
    return records.select("file_path", "record_number", "kind", "record_id", "game_id")


@parses_json
def stream_landing_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the match results as paginated JSON files arrive."""
    feed = Feed(spark, data_dir)
    store = ResultStore(spark, resolve_output_folder(spark, output))
    return results.merge_file_stream(
        feed.stream("landing_files"), feed.targets(), store, every
    ).drain()


@parses_json
def stream_landing_overwrites(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the match results as files are overwritten, retracting any removed records."""
    feed = Feed(spark, data_dir)
    store = ResultStore(spark, resolve_output_folder(spark, output))
    files = feed.stream("landing_files")
    return results.merge_file_stream(
        files, feed.targets(), store, every, REFETCH_FOLDERS
    ).drain()


def stream_match_box(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the match results from the game and stat line streams."""
    feed = Feed(spark, data_dir)
    store = ResultStore(spark, resolve_output_folder(spark, output))
    return results.merge_table_streams(
        _games(feed), _stats(feed), feed.targets(), store, every
    ).drain()


def stream_player_impact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the leaderboard of lead counts, retracting leads invalidated by corrections."""
    feed = Feed(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return leaderboard.start_leaderboard_stream(
        _stats(feed), feed.targets(), folder, every
    ).drain()


def stream_stat_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each version of a stat line once, dropping duplicates and unchanged refetches."""
    stats = _stats(Feed(spark, data_dir))
    return intake.deduplicate_stat_versions(
        stats, resolve_output_folder(spark, output), every
    ).drain()


def stream_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a scoreboard with the latest state of each game."""
    games = _games(Feed(spark, data_dir))
    return monitors.start_scores_stream(
        games, resolve_output_folder(spark, output), every
    ).drain()


@parses_json
def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count API responses, failures and records per hour and endpoint as they arrive."""
    feed = Feed(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    responses = feed.stream("api_responses")
    requests = feed.table("api_requests")
    return monitors.start_response_metrics_stream(
        responses, requests, folder, every
    ).drain()


def stream_box_score_lag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure how long after the final score each team's box score is delivered."""
    feed = Feed(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return monitors.start_box_score_lag_stream(
        _games(feed), _stats(feed), folder, every
    ).drain()
