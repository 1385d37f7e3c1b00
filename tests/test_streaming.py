"""Test that streaming output matches batch output across micro-batch splits and restarts."""

from pathlib import Path
from random import Random

import pytest

from courtledger.catalog import QUERIES
from courtledger.sources.deliveries import flatten_game_deliveries
from courtledger.streaming.monitors import start_scores_stream
from courtledger.streaming.queries import (
    stream_landing_intake,
    stream_landing_overwrites,
    stream_landing_results,
    stream_player_impact,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.concurrently import submit_selected_checks
from tests.feeds import (
    TEAM_NAMES,
    at,
    deliver,
    game,
    game_record,
    landing_file,
    stat_line,
    stat_record,
    target_rows,
)
from tests.messy_feed import MessyFeedGenerator
from tests.statements import get_query_sql

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
STREAMED_TABLES = ("games", "player_stats", "landing_files", "api_responses")
NUM_BATCHES = 3


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture(scope="module")
def stream_checks(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_recovery(name: str) -> None:
        session = spark.newSession()
        output_dir = base_dir / name / "output"
        static_tables = MessyFeedGenerator(seed=2).tables()
        streamed_rows = {table: static_tables.pop(table) for table in STREAMED_TABLES}
        for rows in streamed_rows.values():
            Random(3).shuffle(rows)
        feed_dir = deliver(base_dir / name / "feed", **static_tables)
        for batch in range(NUM_BATCHES):
            if batch:
                delete_last_commit(output_dir)
            deliver(
                feed_dir,
                **{
                    table: rows[batch::NUM_BATCHES]
                    for table, rows in streamed_rows.items()
                },
            )
            assert_matches_sql(
                QUERIES[name](session, feed_dir, str(output_dir)),
                get_query_sql(name),
                feed_dir,
            )

    yield from submit_selected_checks(request, check_recovery)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_resumes_without_data_loss_or_duplicates(request, stream_checks, name):
    stream_checks[request.node].result()


def test_scores_stream_keeps_latest_state_and_first_final_timestamp(feed_of, tmp_path):
    feed = feed_of(games=[game(1, score=(101, 90), fetched_at=at(5))])
    stream = start_scores_stream(
        flatten_game_deliveries(feed.stream("games")), str(tmp_path), every="1 second"
    )
    try:
        stream.query.processAllAvailable()
        deliver(
            feed.folder, games=[game(1, fetched_at=at(3)), game(2, status="Halftime")]
        )
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    scores_df = stream.read().selectExpr(
        "game_id", "home_team_score", "first_final_at < as_of"
    )
    assert_same_rows(scores_df, [(1, 101, True), (2, 100, None)])


def test_stat_correction_retracts_previous_leader(spark, feed_of, tmp_path):
    stat_lines = [stat_line(1, 1, "Ann", 30), stat_line(1, 1, "Bo", 20, 1)]
    feed_dir = feed_of(
        target_teams=target_rows(TEAM_NAMES[1]), player_stats=stat_lines
    ).folder
    impact_df = stream_player_impact(spark, feed_dir, str(tmp_path))
    assert_same_rows(impact_df, [("Ann", 1, 0, 0, 0, 1), ("Bo", 0, 1, 0, 0, 1)])
    deliver(feed_dir, player_stats=[stat_line(1, 1, "Ann", 3, fetched_at=at(1))])
    assert_same_rows(
        stream_player_impact(spark, feed_dir, str(tmp_path)), [("Bo", 1, 1, 0, 0, 2)]
    )


def test_quarantines_invalid_files_and_preserves_valid_records(
    spark, feed_of, tmp_path
):
    # The truncated JSON body is synthetic test data.
    files = [
        landing_file("A_games.json", "[[{"),
        landing_file("B_games.json", [[{"id": 1, "extra": [None]}]]),
    ]
    feed_dir = feed_of(landing_files=files).folder
    stream_landing_intake(spark, feed_dir, f"{tmp_path}/intake")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/intake/rows").select(
            "outcome", "record", "body"
        ),
        [("clean", '{"id": 1,"extra": [null]}', None), ("quarantine", None, "[[{")],
    )
    stream_landing_results(spark, feed_dir, f"{tmp_path}/store")
    quarantine_df = spark.read.parquet(f"{tmp_path}/store/quarantine")
    assert_same_rows(
        quarantine_df.select("file_path", "body"), [("A_games.json", "[[{")]
    )


def test_file_overwrite_retracts_records_and_falls_back_to_older_versions(
    spark, feed_of, tmp_path
):
    def ingest_and_get_totals(*files):
        deliver(feed_dir, landing_files=files)
        return stream_landing_overwrites(spark, feed_dir, str(tmp_path)).select(
            "match_id", "total_pts"
        )

    feed_dir = feed_of(target_teams=target_rows(TEAM_NAMES[1])).folder
    initial_df = ingest_and_get_totals(
        landing_file("A_games.json", [game_record(1), game_record(2)], hours=1),
        landing_file(
            "A_stats.json",
            [stat_record(1, 1, "Ann", 30), stat_record(2, 1, "Bo", 8)],
            hours=2,
        ),
        landing_file("B_stats.json", [stat_record(1, 1, "Ann", 20)], hours=1),
    )
    assert_same_rows(initial_df, [(1, 30), (2, 8)])
    updated_df = ingest_and_get_totals(
        landing_file("refetch/retry/A_stats.json", [], hours=3),
        landing_file("retry/B_stats.json", [stat_record(1, 1, "Ann", 5)], hours=0),
        landing_file("refetch/A_games.json", "", hours=9),
    )
    assert_same_rows(updated_df, [(1, 20)])
