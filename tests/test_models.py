"""Test the fitted models against NumPy references, held-out seasons and injected errors."""

from itertools import permutations
from random import Random

import numpy as np
import pytest

from courtledger.models import queries
from courtledger.models.forecasts import forecast_player_points
from courtledger.models.margins import fit_margin_regression
from courtledger.models.profiles import MEAN_COLUMNS
from courtledger.operators.ridge import solve_ridge
from courtledger.schemas import METRICS
from courtledger.statements import render_sql
from tests.comparing import assert_same_rows, run_sql
from tests.feeds import season_date, game, stat_line
from tests.workload import workload

MATCHUP_SCHEMA = ", ".join(
    ["margin bigint"]
    + [
        f"{side}_{metric} bigint"
        for side in ("home", "visitor")
        for metric in METRICS[1:]
    ]
)


def query_to_pandas(name, feed):
    return run_sql(render_sql(name), feed.folder).to_pandas()


@pytest.fixture(scope="module")
def profiles(sample):
    """Return the sample feed's raw and standardized metric means, indexed by player ID."""
    by_player = (
        query_to_pandas("player_games", sample)
        .dropna(subset=list(METRICS))
        .groupby("player_id")
    )
    means = by_player[list(METRICS)].mean()[by_player.size() >= 10]
    return means, (means - means.mean()) / means.std(ddof=0)


def squared_distances(points, other_points):
    return ((np.asarray(points)[:, None] - np.asarray(other_points)) ** 2).sum(axis=2)


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(50):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
    return squared_distances(points, centroids).min(axis=1).sum()


def test_similar_players_match_brute_force_neighbors(spark, sample, profiles):
    _, vectors = profiles
    actual = (
        queries.similar_players(spark, sample.folder)
        .orderBy("player_id", "place")
        .toPandas()
    )
    distances = np.sqrt(squared_distances(vectors, vectors))
    player_idx, neighbor_idx = map(
        vectors.index.get_indexer, (actual.player_id, actual.neighbor_id)
    )
    assert np.allclose(actual.distance, np.sort(distances)[:, 1:6].ravel())
    assert np.allclose(actual.distance, distances[player_idx, neighbor_idx])


def test_role_cluster_cost_is_close_to_best_k_means_restart(spark, sample, profiles):
    means, vectors = profiles
    actual = (
        queries.player_role_clusters(spark, sample.folder)
        .orderBy("player_id")
        .toPandas()
    )
    assert list(actual.player_id) == list(means.index) and np.allclose(
        actual[MEAN_COLUMNS], means
    )
    assert set(actual.role_id) == set(range(5))
    sq_distances = squared_distances(
        vectors, vectors.groupby(actual.role_id.to_numpy()).mean()
    )
    assert (sq_distances.argmin(axis=1) == actual.role_id).mean() >= 0.95
    min_cost = min(k_means_cost(vectors.to_numpy(), seed) for seed in range(100))
    assert sq_distances[actual.index, actual.role_id].sum() <= 1.2 * min_cost


def test_neighbors_and_roles_handle_few_identical_players(spark, feed_of):
    appearances = {1: 10, 2: 10, 3: 9, None: 10}
    feed = feed_of(
        player_stats=[
            stat_line(game_id, 1, "Ann", 7, 1, 1, 0, player_id=player_id)
            for player_id, game_count in appearances.items()
            for game_id in range(game_count)
        ]
    )
    assert_same_rows(
        queries.similar_players(spark, feed.folder), [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    )
    roles = queries.player_role_clusters(spark, feed.folder)
    assert_same_rows(roles.select("player_id", "role_id"), [(1, 0), (2, 0)])


def test_strength_ratings_match_linear_system_solution(spark, feed_of):
    rng = Random(1)
    pairs = [(0, 1), (0, 1), (2, 0), (3, 0), (4, 5)]
    matchups = [(*pair, rng.randrange(1, 40)) for pair in pairs]
    feed = feed_of(
        games=[
            game(n, home, away, (margin, 0))
            for n, (home, away, margin) in enumerate(matchups)
        ]
    )
    matchup_counts = np.zeros((6, 6))
    margins = np.zeros(6)
    for home, away, margin in matchups:
        matchup_counts[[home, away], [away, home]] += 1
        margins[[home, away]] += margin, -margin
    game_counts = matchup_counts.sum(axis=1)
    strengths = np.linalg.solve(
        np.eye(6) - 0.7 * matchup_counts / game_counts[:, None], margins / game_counts
    )
    ratings = queries.team_strength_ratings(spark, feed.folder)
    assert_same_rows(
        ratings.select("team_id", "rating"), enumerate((100 + strengths).tolist())
    )


def test_elo_uses_month_start_ratings_and_damps_high_volume_months(spark, feed_of):
    home_wins = [game(game_id, game_date=season_date(0)) for game_id in range(70)]
    feed = feed_of(
        games=[*home_wins, game(99, score=(90, 100), game_date=season_date(100))]
    )
    upset_delta = 20 / (1 + 10 ** (-700 / 400))
    assert_same_rows(
        queries.team_elo_ratings(spark, feed.folder).drop("month_start"),
        [
            (1, 70, 1850.0),
            (2, 70, 1150.0),
            (1, 1, 1850 - upset_delta),
            (2, 1, 1150 + upset_delta),
        ],
    )


def test_margin_factors_match_least_squares_fit(spark, sample):
    games = query_to_pandas("matchup_box", sample).dropna()
    differences = [
        games[f"home_{metric}"] - games[f"visitor_{metric}"] for metric in METRICS[1:]
    ]
    design = np.column_stack([np.ones(len(games)), *differences])
    coefficients, (residual_ss,), _, _ = np.linalg.lstsq(design, games.margin)
    r_squared = float(1 - residual_ss / (games.margin.var(ddof=0) * len(games)))
    assert_same_rows(
        queries.margin_factors(spark, sample.folder),
        [
            (term, coefficient, len(games), r_squared)
            for term, coefficient in zip(
                ["intercept", *METRICS[1:]], coefficients.tolist()
            )
        ],
    )


@pytest.mark.parametrize(
    "matchups",
    [
        pytest.param(
            [(n * n, n, 2 * n + 1, n % 3, 0, 0, 0) for n in range(9)], id="collinear"
        ),
        pytest.param(
            [(5, n, n * n, n % 3, 0, 0, 0) for n in range(9)], id="constant margin"
        ),
        pytest.param([], id="no games"),
    ],
)
def test_margin_factors_are_null_for_degenerate_input(spark, matchups):
    fit = fit_margin_regression(
        spark.createDataFrame([*matchups, (1, None, 1, 1, 1, 1, 1)], MATCHUP_SCHEMA)
    )
    assert_same_rows(fit.drop("term"), [(None, len(matchups), None)] * 4)


def test_home_win_forecast_beats_win_rate_baseline(spark, sample):
    games = query_to_pandas("decided_games", sample).set_index("id")
    home_won = games.home_team_score > games.visitor_team_score
    actual = queries.home_win_forecast(spark, sample.folder).toPandas()
    assert_same_rows(
        zip(actual.game_id, actual.home_won), home_won[games.season >= 2023].items()
    )

    def log_loss(probability):
        return -np.log(np.where(actual.home_won, probability, 1 - probability)).mean()

    assert log_loss(actual.home_win_probability) <= 0.98 * log_loss(
        home_won[games.season < 2023].mean()
    )


def test_points_forecast_beats_mean_baseline(spark, sample):
    lines = query_to_pandas("player_games", sample).dropna(
        subset=["pts", "season", "game_date"]
    )
    actual = queries.player_points_forecast(spark, sample.folder).toPandas()
    observed_cols = ["player_id", "game_id", "pts"]
    held_out = lines.loc[lines.season >= 2023, observed_cols].astype(int)
    assert_same_rows(
        actual[observed_cols].to_numpy().tolist(), held_out.to_numpy().tolist()
    )

    def mae(prediction):
        return np.abs(actual.pts.to_numpy() - prediction).mean()

    training_mean = lines.pts[lines.season < 2023].mean()
    assert mae(actual.predicted_pts.to_numpy()) <= 0.9 * mae(training_mean)


@pytest.mark.parametrize(("factor", "shift"), [(1, 100), (10, 0)])
def test_points_forecast_beats_baseline_after_rescaling(sample, factor, shift):
    lines = query_to_pandas("player_games", sample).dropna(
        subset=["pts", "season", "game_date"]
    )
    stats = sample.stats()
    actual = forecast_player_points(
        stats.withColumn("pts", factor * stats.pts + shift), 2023
    ).toPandas()
    training_mean = factor * lines.pts[lines.season < 2023].mean() + shift
    errors = [
        np.abs(actual.pts - pred).mean()
        for pred in (actual.predicted_pts, training_mean)
    ]
    assert errors[0] <= 0.9 * errors[1]


@pytest.mark.parametrize("feed", ["sample", "messy"])
def test_plus_minus_matches_per_season_ridge_regression(request, spark, feed):
    feed, expected = request.getfixturevalue(feed), []
    for season, lines in query_to_pandas("timed_lines", feed).groupby("season"):
        shares = lines.pivot(index="game_id", columns="player_id", values="share")
        design = np.column_stack([shares.fillna(0), np.ones(len(shares))])
        normal_matrix = design.T @ design + np.diag([10] * shares.shape[1] + [0])
        effects = np.linalg.solve(
            normal_matrix, design.T @ lines.groupby("game_id").home_margin.first()
        )
        ratings = zip(shares.count().items(), (100 + effects).tolist())
        expected += [
            (int(season), int(player_id), games, rating)
            for (player_id, games), rating in ratings
        ]
    assert_same_rows(queries.player_adjusted_plus_minus(spark, feed.folder), expected)


def test_multi_block_ridge_matches_closed_form_solution(spark):
    design = np.array([[1, 2, 0, 0], [1, -1, 3, 0], [1, 0, 1, 2], [1, 0, 0, -2]], float)
    targets = np.array([3.0, -1, 4, 2])
    penalties = np.array([0.0, 1, 1, 1])
    terms = [
        (
            7,
            int(row),
            int(col),
            *map(float, (design[row, col], targets[row], penalties[col])),
            0,
        )
        for row, col in zip(*np.nonzero(design))
    ]
    columns = [
        "problem",
        "equation",
        "unknown",
        "weight",
        "target",
        "penalty",
        "neighborhood",
    ]
    solution = solve_ridge(spark.createDataFrame(terms, columns), block_terms=2)
    expected = np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ targets
    )
    assert_same_rows(solution.select("unknown", "value"), enumerate(expected.tolist()))


def test_ridge_iterations_do_not_shuffle_terms(spark):
    rng = np.random.default_rng(4)
    design = np.zeros((1500, 31))
    design[:, 30] = 1
    for row in range(len(design)):
        design[row, row % 3 * 10 : row % 3 * 10 + 10] = rng.random(10)
    targets = rng.normal(size=len(design))
    penalties = np.array([10.0] * 30 + [0])
    terms = [
        (
            7,
            row,
            col,
            *map(float, (design[row, col], targets[row], penalties[col])),
            col // 10,
        )
        for row, col in np.argwhere(design).tolist()
    ]
    columns = [
        "problem",
        "equation",
        "unknown",
        "weight",
        "target",
        "penalty",
        "neighborhood",
    ]
    with workload(spark) as metrics:
        solution = solve_ridge(
            spark.createDataFrame(terms, columns), block_terms=5500
        ).collect()
    expected = np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ targets
    )
    assert [row.value for row in sorted(solution)] == pytest.approx(expected, abs=1e-10)
    assert 0 < metrics["shuffleWriteRecords"] < 4 * len(terms)


@pytest.mark.parametrize(
    "forecast", [queries.home_win_forecast, queries.player_points_forecast]
)
def test_forecasts_do_not_leak_same_day_or_future_data(spark, feed_of, forecast):
    daily_matchups = list(permutations(range(1, 4), 2))
    schedule = daily_matchups * 12
    first_perturbed_id = 60

    def run_forecast(extra_pts):
        rng, games, lines = Random(2), [], []
        for game_id, (home, away) in enumerate(schedule):
            date_fields = {
                "game_date": season_date(game_id // 6),
                "season": 2022 + game_id // 48,
            }
            points = (
                3 * home
                + rng.randrange(9)
                + (extra_pts if game_id >= first_perturbed_id else 0)
            )
            games.append(
                game(game_id, home, away, (2 * points, 6 * away + 7), **date_fields)
            )
            lines.append(
                stat_line(
                    game_id, home, "Ann", points, player_id=home, game=date_fields
                )
            )
        predictions = forecast(
            spark, feed_of(games=games, player_stats=lines).folder
        ).orderBy("game_id")
        return {row.game_id: row[-1] for row in predictions.collect()}

    baseline = run_forecast(0)
    perturbed = run_forecast(20)
    changed_ids = [
        game_id
        for game_id in baseline
        if perturbed[game_id] != pytest.approx(baseline[game_id])
    ]
    assert min(changed_ids) // 6 == first_perturbed_id // 6 + 1


def test_injected_feed_errors_rank_as_top_anomalies(spark, feed_of):
    rng = Random(3)

    def make_realistic_line(**overrides):
        minutes = rng.randrange(10, 40)
        fgm = minutes // 6 + rng.randrange(2)
        counts = {
            name: rng.randrange(1 + minutes // 8)
            for name in ("reb", "ast", "blk", "stl")
        }
        shooting = {"fgm": fgm, "fga": 2 * fgm + 1, "pts": 2 * fgm + rng.randrange(4)}
        return stat_line(
            1, 1, "Ann", time_played=f"{minutes}:00", **counts | shooting | overrides
        )

    injected = {-1: ("pts", 999), -2: ("reb", -4), -3: ("ast", None), -4: ("blk", 40)}
    bad_lines = [
        make_realistic_line(id=stat_id, **dict([error]))
        for stat_id, error in injected.items()
    ]
    injected[-5] = ("reb", 255)
    bad_lines.append(stat_line(1, 1, "Cy", id=-5, reb=255))
    zero_minute_lines = [stat_line(1, 1, "Bo", time_played="00:00") for _ in range(100)]
    lines = (
        [make_realistic_line() for _ in range(3000)]
        + zero_minute_lines
        + bad_lines * 500
    )
    ranking = queries.stat_line_anomalies(
        spark, feed_of(player_stats=lines).folder
    ).collect()

    assert len(ranking) == 3100 + len(injected)
    top_rows = [row for row in ranking if row.place <= len(injected)]
    assert {
        row.stat_id: (row.suspect_field, row.delivered) for row in top_rows
    } == injected


def test_anomaly_scores_use_peer_groups_for_large_counts_and_are_not_rounded(
    spark, feed_of
):
    def make_line(fgm, points, **fields):
        return stat_line(
            1, 1, "Ann", points, fgm=fgm, fga=fgm, time_played=f"{fgm}:00", **fields
        )

    normal_lines = [
        make_line(fgm, 2 * fgm + extra) for fgm in (50, 5000) for extra in range(40)
    ]
    bad_lines = [make_line(50, 6000, id=-1), make_line(50, 6001, id=-2)]
    ranking = queries.stat_line_anomalies(
        spark, feed_of(player_stats=normal_lines + bad_lines).folder
    )
    ranking = sorted(ranking.collect())
    assert [(row.place, row.stat_id) for row in ranking[:2]] == [(1, -2), (2, -1)]
    assert len({row.score for row in ranking}) > len(
        {round(row.score, 2) for row in ranking}
    )
