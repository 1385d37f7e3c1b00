"""Tests for batch job output, including after interruptions and reruns."""

from datetime import UTC, datetime

import pytest
from courtledger.jobs import season
from courtledger.jobs.upkeep import ResultStore, SeasonStore, build_increment
from courtledger.plans.history import get_results_as_of, build_results_history
from courtledger.quality.queries import (
    game_validation,
    results_column_fit,
    stat_line_validation,
)
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sources.feed import Feed
from courtledger.workspace import spool
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.feeds import (
    TEAM_NAMES,
    at,
    list_data_files,
    game,
    stat_line,
    team_name_fields,
    target_rows,
    team_rows,
)
from tests.statements import get_query_sql
from tests.workload import workload

TARGETS = target_rows(TEAM_NAMES[1], TEAM_NAMES[2], "Nobody")


def stop(*_):
    raise InterruptedError


@pytest.fixture
def deliveries(feed_of):
    def build(games=(), stat_lines=()):
        feed = feed_of(games=games, player_stats=stat_lines, target_teams=TARGETS)
        return feed.games(), feed.stats(), feed.targets()

    return build


def test_landed_records_round_trip(messy, tmp_path):
    stats_df = messy.table("player_stats")
    landed_df = season.land_stats(
        stats_df, stats_df.select("team_id").distinct(), str(tmp_path)
    )
    assert_same_rows(landed_df.select(*stats_df.columns), stats_df)


def test_landed_timestamps_are_independent_of_session_time_zone(
    spark, feed_of, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    historical_row = stat_line(
        1, 1, "Ann", fetched_at=datetime(1883, 1, 1, 1, 2, 3, 4, tzinfo=UTC)
    )
    stats_df = Feed(session, feed_of(player_stats=[historical_row]).folder).table(
        "player_stats"
    )
    landed_df = season.land_stats(stats_df, stats_df.select("team_id"), str(tmp_path))
    assert_same_rows(landed_df.select("fetched_at"), stats_df.select("fetched_at"))


def test_merge_upserts_and_deletes_without_rewriting_other_games(
    spark, deliveries, tmp_path, monkeypatch
):
    store = ResultStore(spark, str(tmp_path))

    def merge(games_df, stats_df, targets_df):
        store.merge(build_increment(games_df, stats_df), targets_df)

    merge(
        *deliveries(
            map(game, (1, 2, 3)), [stat_line(i, 1, "Ann", 10) for i in (1, 2, 3, 4)]
        )
    )
    initial_files = list_data_files(tmp_path / "results")

    increment = deliveries(
        [game(2, home_team=team_name_fields("Renamed"), fetched_at=at(1)), game(4)],
        [stat_line(1, 1, "Bo", 5), stat_line(1, 1, "Ann", 99, fetched_at=at(-1))],
    )
    side_effects = iter([KeyedTable.publish, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "publish", lambda *args: next(side_effects)(*args))
        merge(*increment)
    files_per_run = []
    for _ in range(2):
        merge(*increment)
        assert_same_rows(
            store.read().select("match_id", "total_pts"), [(1, 15), (3, 10), (4, 10)]
        )
        files_per_run.append(list_data_files(tmp_path))
    assert files_per_run[0] == files_per_run[1]
    changes_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path / "results") - initial_files)
    )
    assert_same_rows(changes_df.select("match_id").distinct(), [(1,), (2,), (4,)])


def test_incremental_write_size_is_independent_of_store_size(
    spark, deliveries, tmp_path
):
    def measure_bytes_written(num_games):
        folder = tmp_path / str(num_games)
        stat_lines = [stat_line(i, 1, "Ann", i % 40) for i in range(num_games)]
        late_stat_lines = [
            stat_line(i, 1, "Bo", 3) for i in range(0, num_games, num_games // 100)
        ]
        games = map(game, range(num_games))
        for *increment, targets_df in (
            deliveries(games, stat_lines),
            deliveries(stat_lines=late_stat_lines),
        ):
            existing_files = list_data_files(folder)
            ResultStore(spark, str(folder)).merge(
                build_increment(*increment), targets_df
            )
        return sum(
            file.stat().st_size for file in list_data_files(folder) - existing_files
        )

    assert measure_bytes_written(10_000) == pytest.approx(
        measure_bytes_written(1000), rel=0.1
    )


def test_history_supports_point_in_time_queries(spark, deliveries):
    games = [
        game(1),
        game(1, fetched_at=at(1)),
        game(1, home_team=team_name_fields("X"), fetched_at=at(6)),
    ]
    points_by_hour = {2: 10, 3: 10, 4: 12, 5: 10}
    stat_lines = [
        stat_line(1, 1, "Ann", pts, fetched_at=at(hours))
        for hours, pts in points_by_hour.items()
    ]
    history_df = spool(build_results_history(*deliveries(games * 2, stat_lines * 2)))
    assert_same_rows(
        history_df.selectExpr("total_pts", "hour(valid_from)", "hour(valid_to)"),
        [(10, 2, 4), (12, 4, 5), (10, 5, 6)],
    )
    for hours, expected in {1: [], 2: [(10,)], 4: [(12,)], 5.5: [(10,)], 6: []}.items():
        assert_same_rows(
            get_results_as_of(history_df, at(hours)).select("total_pts"), expected
        )


def test_history_shuffles_stat_lines_once_for_non_skewed_games(spark, deliveries):
    stat_lines = [stat_line(i // 40, 1, f"P{i % 40}", i % 31) for i in range(2000)]
    tables = deliveries(map(game, range(50)), stat_lines)
    with workload(spark) as metrics:
        assert len(build_results_history(*tables).collect()) == 50
    assert (
        0
        < metrics["shuffleWriteRecords"] + metrics["outputRecords"]
        < 1.5 * len(stat_lines)
    )


def test_history_matches_sql_with_skewed_and_non_skewed_games(messy, monkeypatch):
    game_ids_df = messy.games().select("game_id").union(messy.stats().select("game_id"))
    row_counts = sorted(
        row["count"] for row in game_ids_df.groupBy("game_id").count().collect()
    )
    assert (median_count := row_counts[len(row_counts) // 2]) < row_counts[-1]
    monkeypatch.setattr("courtledger.plans.history._FEW_DELIVERIES", median_count)
    history_df = build_results_history(messy.games(), messy.stats(), messy.targets())
    assert_matches_sql(history_df, get_query_sql("results_history_job"), messy.folder)


def test_backfill_overwrites_one_season_partition_even_with_empty_input(
    spark, deliveries, tmp_path
):
    def build_tables(points):
        games = [game(year, season=year) for year in (2022, 2023)]
        return deliveries(
            games, [stat_line(year, 1, "Ann", points) for year in (2022, 2023)]
        )

    store = SeasonStore(spark, str(tmp_path))
    store.rebuild(*build_tables(1))
    other_season_files = list_data_files(tmp_path / "season=2022")
    for _ in range(2):
        store.backfill(*build_tables(2), 2023)
    assert_same_rows(store.read().select("season", "total_pts"), [(2022, 1), (2023, 2)])
    store.backfill(*deliveries(), 2023)
    assert_same_rows(store.read().select("season", "total_pts"), [(2022, 1)])
    assert (
        other_season_files
        and list_data_files(tmp_path / "season=2022") == other_season_files
    )


@pytest.mark.parametrize(
    ("check", "key"),
    [
        (game_validation, "id"),
        (stat_line_validation, "game_id"),
        (results_column_fit, "match_id"),
    ],
)
def test_each_validated_row_is_either_clean_or_quarantined(
    spark, feed_of, tmp_path, check, key
):
    feed = feed_of(
        teams=team_rows(),
        target_teams=TARGETS,
        games=[game(1), game(2, score=(90, 90))] * 2,
        player_stats=[stat_line(1, 1, "é" * 100), stat_line(2, 1, "é" * 101, pts=-1)]
        * 2,
    )
    check(spark, feed.folder, str(tmp_path))
    (table_path,) = tmp_path.iterdir()
    stored_df = spark.read.parquet(str(table_path))
    assert_same_rows(
        stored_df.select(key, "outcome"), [(1, "clean"), (2, "quarantine")]
    )
