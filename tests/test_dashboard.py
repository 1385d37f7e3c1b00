"""Tests for dashboard metrics, checked against worked examples and NumPy."""

from random import Random

import numpy as np
import pytest

from courtledger.plans import dashboard
from courtledger.schemas import MATCH_RESULTS_SCHEMA
from tests.comparing import assert_same_rows


@pytest.fixture
def results_of(spark):
    return lambda rows: spark.createDataFrame(rows, MATCH_RESULTS_SCHEMA)


def score_rows(points_by_team):
    return [
        {"team_name": team, "game_points": points}
        for team, team_points in points_by_team.items()
        for points in team_points
    ]


def test_team_averages_round_half_to_even(results_of):
    points_by_team = {
        "2.25": [2, 2, 2, 3, None],
        "2.75": [2, 3, 3, 3],
        "-2.25": [-2, -2, -2, -3],
        "0.15": [3, *[0] * 19],
        "none": [None],
    }
    assert_same_rows(
        dashboard.compute_team_averages(results_of(score_rows(points_by_team))).select(
            "team_name", "avg_points"
        ),
        [("2.25", 2.2), ("2.75", 2.8), ("-2.25", -2.2), ("0.15", 0.2), ("none", None)],
    )


def test_score_equal_to_iqr_bound_is_not_an_outlier(results_of):
    results_df = results_of(
        score_rows({"A": [70, 100, 110, 120, 151, None], "B": [7], "C": [None]})
    )
    assert_same_rows(
        dashboard.compute_box_plot_stats(results_df),
        [("A", 5, 100.0, 110.0, 120.0, 70, 120, 1), ("B", 1, 7.0, 7.0, 7.0, 7, 7, 0)],
    )
    assert_same_rows(
        dashboard.find_outlier_games(results_df), [("A", None, 151, "high")]
    )


def test_exact_quartiles_match_numpy_and_approximations_are_within_tolerance(
    results_of,
):
    rng = Random(1)
    points_by_team = {
        str(size): rng.choices(range(9000), k=size) for size in (1, 2, 7, 30_000)
    }
    results_df = results_of(score_rows(points_by_team))
    for row in dashboard.compute_box_plot_stats(results_df).collect():
        quartiles = np.percentile(points_by_team[row.team_name], [25, 50, 75])
        assert [row.q1, row.median, row.q3] == list(quartiles)

    estimates = dashboard.approximate_quartiles(results_df).collect()
    assert {row.team_name: row.games for row in estimates} == {
        team: int(team) for team in points_by_team
    }
    for row in estimates:
        values = np.array(points_by_team[row.team_name])
        for name, probability in dashboard.QUARTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.01) * row.games + 1
            assert (values <= row[name]).sum() >= (probability - 0.01) * row.games - 1


def test_leaderboards_skip_blank_names_and_break_ties_by_name(results_of):
    leaders = [
        ("Bo", "Ann"),
        ("Ann", ""),
        ("Cy", "Cy"),
        ("Cy", None),
        ("", ""),
        ("", ""),
        ("", ""),
    ]
    results_df = results_of(
        [
            {"best_scorer": scorer, "best_blocker": blocker}
            for scorer, blocker in leaders
        ]
    )
    assert_same_rows(
        dashboard.rank_best_scorers(results_df, limit=2), [(1, "Cy", 2), (2, "Ann", 1)]
    )
    assert_same_rows(
        dashboard.rank_players_by_impact(results_df, limit=2),
        [(1, "Cy", 2, 0, 0, 1, 3), (2, "Ann", 1, 0, 0, 1, 2)],
    )
