"""Test box score and match result business rules on small, hand-verifiable datasets."""

import pytest

from courtledger.errors import FeedError
from courtledger.plans import box_scores
from courtledger.plans.games import get_latest_games_with_counts, get_target_scores
from courtledger.plans.results import (
    build_legacy_results,
    build_match_results,
    find_restatements,
)
from courtledger.plans.targets import resolve_targets, create_target_list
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


@pytest.fixture
def inputs(feed_of):
    def build_inputs(games=(), lines=(), targets=(OWLS, FOXES, OWLS)):
        feed = feed_of(
            games=games, player_stats=lines, target_teams=target_rows(*targets)
        )
        return feed.games(), feed.stats(), feed.targets()

    return build_inputs


@pytest.fixture
def kept_lines(inputs):
    return lambda *lines, **kwargs: box_scores.get_latest_target_lines(
        *inputs(lines=lines, **kwargs)[1:]
    )


def test_match_results_have_one_row_per_team_with_its_own_score(inputs):
    duplicate_games = [
        game(1, score=(100, 90)),
        game(1, score=(100, 90), fetched_at=at(1)),
    ]
    lines = [
        stat_line(1, 1, "Ann", 60, 1, 2, 3),
        stat_line(1, 1, "Bo", 40, 5, 0, 0),
        stat_line(1, 2, "Cy", 90),
    ]
    assert_same_rows(
        build_match_results(*inputs(duplicate_games, lines * 2)),
        [
            (1, 1, OWLS, 100, 100, 6, 2, 3, "Ann", "Bo", "Ann", "Ann"),
            (1, 2, FOXES, 90, 90, None, None, None, "Cy", None, None, None),
        ],
    )


def test_same_home_and_visitor_team_yields_two_rows(inputs):
    results = build_match_results(
        *inputs([game(1, home=1, visitor=1)], [stat_line(1, 1, "Ann", 5)])
    )
    assert_same_rows(results.select("team_id", "game_points"), [(1, 100), (1, 90)])


def test_legacy_results_keep_duplicate_games_and_give_visitors_the_home_score(inputs):
    games = [game(1), game(1)]
    lines = [stat_line(1, 1, "Ann", 5), stat_line(1, 2, "Cy", 7)]
    legacy = build_legacy_results(*inputs(games, lines))
    assert_same_rows(
        legacy.select("team_name", "game_points"), [(OWLS, 100), (FOXES, 100)] * 2
    )


def test_latest_game_record_preserves_nulls(inputs):
    games, _, _ = inputs(
        [game(1), game(1), game(1, score=(None, 95), fetched_at=at(2))]
    )
    latest_games = get_latest_games_with_counts(games).select(
        "home_team_score", "visitor_team_score", "deliveries"
    )
    assert_same_rows(latest_games, [(None, 95, 3)])


def test_target_names_match_exactly(inputs):
    name_variants = [OWLS, OWLS.upper(), f"{OWLS} ", None]
    games, _, targets = inputs(
        [
            game(game_id, visitor=3, home_team=team_name_fields(name))
            for game_id, name in enumerate(name_variants)
        ]
    )
    assert_same_rows(
        get_target_scores(games, targets).select("match_id", "side"), [(0, "home")]
    )


def test_deduplication_keeps_latest_fetch_then_highest_id(kept_lines):
    lines = kept_lines(
        stat_line(1, 1, "Ann", None, fetched_at=at(5)),
        stat_line(1, 1, "Ann", 10),
        stat_line(1, 1, "Bo", 2, id=8),
        stat_line(1, 1, "Bo", 3, id=7),
        stat_line(1, 1, "Bo", 99, fetched_at=at(9), team=team_name_fields("ASH OWLS")),
    )
    assert_same_rows(lines.select("player", "pts"), [("Ann", None), ("Bo", 2)])


def test_player_names_skip_null_parts_and_are_not_trimmed(kept_lines):
    name_parts = [("A", "B"), (None, "B"), ("", "B"), ("A", None), (None, None)]
    lines = kept_lines(
        *[
            stat_line(1, 1, None, player=dict(zip(["first_name", "last_name"], name)))
            for name in name_parts
        ]
    )
    assert_same_rows(lines.select("player"), [("A B",), ("B",), (" B",), ("A",), ("",)])


def test_leaders_break_ties_by_name_ascending_and_allow_zero(kept_lines):
    lines = kept_lines(
        stat_line(1, 1, "ann", 9, 0, -(2**63)),
        stat_line(1, 1, "Zed", 9, 0),
        stat_line(1, 1, None, 1, 0),
    )
    assert_same_rows(
        box_scores.aggregate_box_scores(lines),
        [(1, 1, OWLS, 19, 0, -(2**63), None, "Zed", "", "ann", None, 3)],
    )


def test_leaders_are_ranked_per_team_id_across_team_names(kept_lines):
    lines = kept_lines(
        stat_line(1, 1, "Ann", 9, 1),
        stat_line(1, 1, "Bo", 4, 1, team=team_name_fields(FOXES)),
    )
    assert_same_rows(
        box_scores.aggregate_box_scores(lines).select(
            "team_name", "best_scorer", "best_rebounder"
        ),
        [(OWLS, "Ann", "Ann"), (FOXES, None, "Bo")],
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_team_maxima_and_tied_leaders(kept_lines, balanced):
    lines = kept_lines(
        stat_line(1, 1, "Ann", 9, -2),
        stat_line(1, 1, "Bo", 9, -1),
        stat_line(1, 1, "Cy"),
    )
    assert_same_rows(
        box_scores.with_team_maxima(lines, balanced).select(
            "max_pts", "max_reb", "max_ast"
        ),
        [(9, -1, None)] * 3,
    )
    assert_same_rows(
        box_scores.find_leaders_with_ties(lines, balanced).drop("match_id", "team_id"),
        [("pts", "Ann", 9, 2), ("pts", "Bo", 9, 2), ("reb", "Bo", -1, 1)],
    )


def test_restatements_include_only_changed_rows_of_existing_games(inputs):
    games = [game(1), game(2), game(2, fetched_at=at(9)), game(3, fetched_at=at(9))]
    lines = [stat_line(game_id, 1, "Ann", 5) for game_id in (1, 2, 3)]
    changes = find_restatements(
        *inputs(games, [*lines, stat_line(1, 1, "Ann", 4, fetched_at=at(5))]), at(5)
    )
    assert_same_rows(
        changes.select("change_kind", "match_id", "total_pts"),
        [("removed", 1, 5), ("added", 1, 4)],
    )


def test_resolve_targets_picks_highest_id_and_rejects_unknown_names_when_strict(
    spark, feed_of
):
    teams = feed_of(teams=team_rows({1: OWLS, 2: FOXES, 9: OWLS})).table("teams")
    targets = create_target_list(spark, [OWLS, "Nobody", OWLS])
    assert_same_rows(
        resolve_targets(targets, teams),
        [(1, OWLS, 9, 2), (2, "Nobody", None, 0), (3, OWLS, 9, 2)],
    )
    with pytest.raises(FeedError, match="Nobody"):
        resolve_targets(targets, teams, strict=True)
