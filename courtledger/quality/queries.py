"""Predefined data quality queries over a feed folder.

Checks that quarantine records write them under `output`, which defaults to a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtledger.jobs.extraction import extract_response_records
from courtledger.plans.queries import match_box
from courtledger.quality import (
    extraction,
    history,
    landing,
    reconciliation,
    targets,
    validation,
)
from courtledger.quality.feed import find_field_mismatches
from courtledger.session import parses_json
from courtledger.sinks.parquet import write_with_quarantine
from courtledger.sources.deliveries import GAME_TEAM_KEYS, split_records
from courtledger.sources.feed import Feed
from courtledger.sources.landing import filter_record_entries, parse_typed_entries
from courtledger.sources.responses import (
    parse_successful_responses,
    resolve_pagination_chain,
)
from courtledger.workspace import materialize, resolve_output_folder, spool


@parses_json
def response_page_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each response's verdict, record count and next cursor, and quarantine failures."""
    audit = extraction.audit_pages(Feed(spark, data_dir).table("api_responses"))
    table_path = f"{resolve_output_folder(spark, output)}/audited_responses"
    stored_audit = write_with_quarantine(
        audit, col("verdict") != extraction.OK, table_path
    )
    return stored_audit.select(
        "response_id", "request_id", "verdict", "records", "next_cursor"
    )


@parses_json
def cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's pagination is complete, and where to resume if it is not."""
    feed = Feed(spark, data_dir)
    visited_pages = materialize(
        resolve_pagination_chain(
            parse_successful_responses(feed.table("api_responses"))
        )
    )
    return extraction.audit_pagination(feed.table("api_requests"), visited_pages)


@parses_json
def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stat records returned for each requested team and game."""
    feed = Feed(spark, data_dir)
    return spool(
        extraction.compute_game_coverage(
            feed.table("api_requests"), feed.table("api_responses")
        )
    )


@parses_json
def landing_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report landing files that would silently lose data, and quarantine them with their bodies."""
    files = Feed(spark, data_dir).table("landing_files")
    quarantined_files = landing.quarantine_files(
        files, f"{resolve_output_folder(spark, output)}/faulty_files", strict
    )
    return quarantined_files.select("file_path", "reason", "records", "strays")


@parses_json
def landing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field and JSON type occurs in the landing records."""
    return spool(landing.profile_fields(Feed(spark, data_dir).table("landing_files")))


@parses_json
def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing and API records that are missing from the typed tables or differ from them."""
    feed = Feed(spark, data_dir)
    landing_records = spool(
        filter_record_entries(parse_typed_entries(feed.table("landing_files")))
    )
    response_records = extract_response_records(
        feed.table("api_requests"), feed.table("api_responses")
    )
    deliveries_by_source = {
        "landing": split_records(landing_records),
        "responses": split_records(response_records),
    }
    return find_field_mismatches(deliveries_by_source, (feed.games(), feed.stats()))


def game_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report rule violations in the latest game records, writing each as valid or quarantined."""
    feed = Feed(spark, data_dir)
    checked_games = validation.check_games(feed.table("games"), feed.table("teams"))
    violations = validation.quarantine_records(
        checked_games, f"{resolve_output_folder(spark, output)}/checked_games"
    )
    return violations.select(col("id").alias("game_id"), "rule", "season")


def stat_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report rule violations in stat line deliveries, writing each as valid or quarantined."""
    feed = Feed(spark, data_dir)
    checked_lines = validation.check_stat_lines(
        feed.table("player_stats"), feed.table("games")
    )
    violations = validation.quarantine_records(
        checked_lines, f"{resolve_output_folder(spark, output)}/checked_lines"
    )
    return violations.select(
        col("id").alias("stat_id"), "fetched_at", "rule", "game_id"
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find final games where a team's score differs from the sum of its players' points."""
    feed = Feed(spark, data_dir)
    return reconciliation.find_score_mismatches(
        feed.games(), feed.stats_by(GAME_TEAM_KEYS), feed.targets()
    )


def missing_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target teams' final games with no stat lines, in batches of five for refetching."""
    feed = Feed(spark, data_dir)
    return reconciliation.find_games_missing_stats(
        feed.games(), feed.stats(), feed.targets()
    )


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teammates merged by name-based deduplication, and the points lost as a result."""
    feed = Feed(spark, data_dir)
    return reconciliation.find_player_name_collisions(
        feed.stats_by(GAME_TEAM_KEYS), feed.targets()
    )


def results_column_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile results against INT and VARCHAR(100) limits, and quarantine rows that exceed them."""
    table_path = f"{resolve_output_folder(spark, output)}/checked_results"
    stored_results = write_with_quarantine(
        match_box(spark, data_dir), reconciliation.has_out_of_range_value(), table_path
    )
    return reconciliation.profile_result_columns(stored_results)


def target_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely team for each unmatched target name."""
    feed = Feed(spark, data_dir)
    return targets.suggest_name_corrections(
        feed.targets(), feed.table("teams"), feed.games()
    )


def target_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target teams' scores and stat records dropped because of a team name mismatch."""
    feed = Feed(spark, data_dir)
    return targets.count_dropped_target_records(
        feed.games(), feed.stats(), feed.targets(), feed.table("teams")
    )


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value changed by a later delivery of the same stat record."""
    return history.find_corrections(Feed(spark, data_dir).stats())


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names delivered for each team id, with their validity periods."""
    return history.build_team_name_history(Feed(spark, data_dir).games())


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player, with counts of name variants and name collisions.

    When players are keyed by name, variants split one player and collisions merge several.
    """
    return history.build_player_directory(Feed(spark, data_dir).stats())
