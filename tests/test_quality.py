"""Test the data quality checks for the target list and match results on worked examples."""

from courtledger.plans.queries import legacy_differences, stats_call_plan
from courtledger.quality import queries
from tests.comparing import assert_same_rows
from tests.feeds import (
    TEAM_NAMES,
    at,
    game,
    stat_line,
    team_name_fields,
    target_rows,
    team_rows,
)

OWLS, FOXES = TEAM_NAMES[1], TEAM_NAMES[2]


def test_name_repairs_resolve_unmatched_targets_to_teams(spark, feed_of):
    feed = feed_of(
        teams=team_rows(),
        target_teams=target_rows(
            FOXES, "ash owls ", "ash owls ", "Birch Athletic", "Nobody"
        ),
        games=[
            game(
                1,
                2,
                3,
                home_team=team_name_fields("Birch Athletic"),
                visitor_team=team_name_fields("ASH OWLS"),
            )
        ],
    )
    assert_same_rows(
        queries.target_name_repairs(spark, feed.folder),
        [
            ("ash owls ", "spelling", 1, OWLS),
            ("Birch Athletic", "former_name", 2, FOXES),
            ("Nobody", None, None, None),
        ],
    )


def test_filter_losses_count_rows_dropped_by_name_mismatch(spark, feed_of):
    feed = feed_of(
        teams=team_rows(),
        target_teams=target_rows(OWLS),
        games=[
            game(1, home_team=team_name_fields("Owls")),
            game(2, home_team=None),
            game(2, fetched_at=at(1)),
        ],
        player_stats=[
            stat_line(1, 1, "Ann", team=None),
            stat_line(1, 1, "Bo"),
            stat_line(1, 2, "Cy"),
        ]
        * 2,
    )
    assert_same_rows(
        queries.target_filter_losses(spark, feed.folder),
        [(1, OWLS, "Owls", 1, 0), (1, OWLS, None, 0, 1)],
    )


def test_games_are_requested_in_batches_of_five(spark, feed_of):
    feed = feed_of(
        teams=team_rows(),
        target_teams=target_rows(OWLS),
        games=[*map(game, range(6, 13)), game(5, status="Postponed")],
        player_stats=[stat_line(7, 1, "Ann", team=None), stat_line(8, 2, "Cy")],
    )
    assert_same_rows(
        stats_call_plan(spark, feed.folder),
        [(1, 1, 5, "5,6,7,8,9"), (1, 2, 3, "10,11,12")],
    )
    assert_same_rows(
        queries.missing_box_scores(spark, feed.folder).select("game_id", "batch"),
        [(6, 1), (8, 1), (9, 1), (10, 1), (11, 1), (12, 2)],
    )


def test_legacy_differences_distinguish_three_defect_types(spark, feed_of):
    feed = feed_of(
        target_teams=target_rows(OWLS, FOXES),
        games=[game(1), game(1), game(2, visitor=3)],
        player_stats=[
            stat_line(1, 1, "Ann", 5),
            stat_line(1, 2, "Cy", 7),
            stat_line(2, 1, "Ann", 5),
        ],
    )
    assert_same_rows(
        legacy_differences(spark, feed.folder), [(1, 1, 0, 1, 0), (1, 2, 1, 0, 2)]
    )


def test_name_collisions_drop_points_of_all_but_latest_record(spark, feed_of):
    lines = [
        stat_line(1, 1, "Ann", pts, player_id=player_id)
        for player_id, pts in enumerate([60, None, 40])
    ]
    feed = feed_of(target_teams=target_rows(OWLS), games=[game(1)], player_stats=lines)
    assert_same_rows(
        queries.namesake_collisions(spark, feed.folder), [(1, 1, "Ann", 3, 2, 60)]
    )
    discrepancies = queries.score_reconciliation(spark, feed.folder)
    assert_same_rows(discrepancies, [(1, 1, OWLS, 100, 40, 60, 1)])


def test_corrections_include_changes_from_and_to_null(spark, feed_of):
    history = [5, 5, None, None, 5]
    lines = [
        stat_line(1, 1, "Ann", pts, id=1, fetched_at=at(hour))
        for hour, pts in enumerate(history)
    ]
    changes = queries.stat_corrections(
        spark, feed_of(player_stats=lines[::-1] * 2).folder
    )
    assert_same_rows(
        changes.select("metric", "old_value", "new_value"),
        [("pts", 5, None), ("pts", None, 5)],
    )
