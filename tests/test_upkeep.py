"""Tests for the shuffle volume and write amplification of result store merges."""

import pytest

from courtledger.jobs.queries import results_upsert
from courtledger.jobs.upkeep import ResultStore, build_increment
from courtledger.operators.groups import apply_bloom_filter
from courtledger.sources.feed import Feed
from tests.comparing import assert_matches_sql
from tests.feeds import TEAM_NAMES, at, game, stat_line, target_rows
from tests.statements import get_query_sql
from tests.workload import workload

TARGETS = target_rows(TEAM_NAMES[1])
GAMES = [game(game_id) for game_id in range(50)]
STAT_LINES = [stat_line(i // 60, 1, f"P{i % 60}", i % 31) for i in range(3000)]


def test_batch_is_shuffled_once_and_written_once(spark, feed_of, tmp_path):
    feed = feed_of(target_teams=TARGETS, games=GAMES, player_stats=STAT_LINES)
    store = ResultStore(spark, str(tmp_path))
    with workload(spark) as metrics:
        store.merge(build_increment(feed.games(), feed.stats()), feed.targets())
    assert_matches_sql(store.read(), get_query_sql("match_box"), feed.folder)
    assert len(STAT_LINES) < metrics["shuffleWriteRecords"] < 1.5 * len(STAT_LINES)
    assert len(STAT_LINES) < metrics["outputRecords"] < 1.5 * len(STAT_LINES)


def test_increments_are_shuffled_once_and_written_once(spark, feed_of):
    stat_lines = [
        {**row, "fetched_at": at(i // 1020)} for i, row in enumerate(STAT_LINES)
    ]
    feed = feed_of(target_teams=TARGETS, games=GAMES, player_stats=stat_lines)
    with workload(spark) as metrics:
        results_df = results_upsert(spark, feed.folder, increment_ends=[at(1), at(2)])
    assert_matches_sql(results_df, get_query_sql("match_box"), feed.folder)
    assert len(stat_lines) < metrics["shuffleWriteRecords"] < 1.5 * len(stat_lines)
    assert len(stat_lines) < metrics["outputRecords"] < 1.5 * len(stat_lines)


def test_merges_increment_with_skewed_game(spark, feed_of):
    skewed_lines = [
        stat_line(0, 1, f"P{i}", i % 40, fetched_at=at(1)) for i in range(2000)
    ]
    feed = feed_of(
        target_teams=TARGETS, games=GAMES, player_stats=STAT_LINES + skewed_lines
    )
    results_df = results_upsert(spark, feed.folder, increment_ends=[at(1)])
    assert_matches_sql(results_df, get_query_sql("match_box"), feed.folder)


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled to mimic large target lists and increments."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_large_target_and_key_lists_do_not_reshuffle_stat_lines(
    without_broadcasts, feed_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("courtledger.sinks.keyed_table._PUSHED_IDS", 1)
    store = ResultStore(without_broadcasts, str(tmp_path))

    def merge_and_count_shuffled(**tables):
        feed = Feed(without_broadcasts, feed_of(target_teams=TARGETS, **tables).folder)
        with workload(without_broadcasts) as metrics:
            store.merge(build_increment(feed.games(), feed.stats()), feed.targets())
        return metrics["shuffleWriteRecords"]

    late_lines = [
        stat_line(game_id, 1, "P1", 50, fetched_at=at(1)) for game_id in (3, 30)
    ]
    assert (
        len(STAT_LINES)
        < merge_and_count_shuffled(games=GAMES, player_stats=STAT_LINES)
        < 1.5 * len(STAT_LINES)
    )
    assert (
        0 < merge_and_count_shuffled(player_stats=late_lines) < 0.25 * len(STAT_LINES)
    )
    full_feed = feed_of(
        target_teams=TARGETS, games=GAMES, player_stats=STAT_LINES + late_lines
    )
    assert_matches_sql(store.read(), get_query_sql("match_box"), full_feed.folder)


def test_bloom_filter_has_no_false_negatives_with_mismatched_key_types(spark):
    keys_df = spark.range(-5000, 5000, 10).selectExpr("CAST(id AS int) AS id")
    matched_ids = {
        row.id
        for row in apply_bloom_filter(spark.range(-5000, 5000), keys_df).collect()
    }
    assert matched_ids >= set(range(-5000, 5000, 10)) and len(matched_ids) < 1100
