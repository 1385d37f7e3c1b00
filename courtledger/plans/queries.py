"""Query entry points that run the core plans against a feed directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators.groups import GroupingStrategy
from courtledger.plans import box_scores, dashboard, games, results, selection, targets
from courtledger.sources.deliveries import GAME_TEAM_KEYS
from courtledger.sources.feed import Feed

SEASON = 2023
PUBLISHED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def _lines(feed: Feed) -> tuple[DataFrame, bool]:
    """Return the target teams' latest stat lines, and whether the game-team groups are balanced."""
    stats = feed.stats()
    strategy = GroupingStrategy.measure(stats, GAME_TEAM_KEYS)
    return (
        box_scores.get_latest_target_lines(strategy.gather(stats), feed.targets()),
        strategy.balanced,
    )


def _results(feed: Feed, *extra: str) -> DataFrame:
    return results.build_match_results(
        feed.games(), feed.stats_by(GAME_TEAM_KEYS), feed.targets(), extra
    )


def team_lookup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Resolve each target name to a team id, preserving the order of the target list."""
    feed = Feed(spark, data_dir)
    resolved = targets.resolve_targets(feed.targets(), feed.table("teams"), strict)
    return resolved.orderBy("list_order")


def stats_call_plan(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Plan the calls the collector must make to fetch each target team's stat lines for a season."""
    feed = Feed(spark, data_dir)
    teams = targets.get_matched_targets(
        targets.resolve_targets(feed.targets(), feed.table("teams"))
    )
    return selection.plan_stats_calls(
        selection.select_season_games(feed.table("games"), teams, season)
    )


def game_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and delivery count of each game."""
    return games.get_latest_games_with_counts(Feed(spark, data_dir).games())


def role_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score row per game and target team, whether home or visitor."""
    feed = Feed(spark, data_dir)
    scores = games.get_target_scores(feed.games(), feed.targets())
    return scores.select("match_id", "side", "team_name", "team_id", "points")


def stat_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target teams' latest stat line per game, team and player name."""
    lines, _ = _lines(Feed(spark, data_dir))
    return lines


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target team's stat lines with the team's per-game maximum of each metric."""
    return box_scores.with_team_maxima(*_lines(Feed(spark, data_dir)))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and leading players per game and target team."""
    return box_scores.aggregate_box_scores(stat_dedup(spark, data_dir)).drop(
        "line_count"
    )


def tied_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metric leaders including ties, whereas the match results name only one."""
    return box_scores.find_leaders_with_ties(*_lines(Feed(spark, data_dir)))


def match_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match results: each target team's score, totals and leaders in each game."""
    return _results(Feed(spark, data_dir))


def match_box_asis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match results under the legacy rules, for comparison during a migration."""
    feed = Feed(spark, data_dir)
    return results.build_legacy_results(
        feed.games(), feed.stats_by(GAME_TEAM_KEYS), feed.targets()
    )


def legacy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, duplicate and incorrect legacy result rows per game and team."""
    feed = Feed(spark, data_dir)
    return results.find_legacy_discrepancies(
        feed.games(), feed.stats_by(GAME_TEAM_KEYS), feed.targets()
    )


def results_changes(
    spark: SparkSession, data_dir: str, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Return the result rows removed or added by late-arriving deliveries after `published_at`."""
    feed = Feed(spark, data_dir)
    return results.find_restatements(
        feed.games(), feed.stats(), feed.targets(), published_at
    )


def team_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's average points, rebounds, assists and blocks per game."""
    return dashboard.compute_team_averages(match_box(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five players who were most often their team's best scorer."""
    return dashboard.rank_best_scorers(match_box(spark, data_dir))


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each team's points per game."""
    return dashboard.compute_box_plot_stats(match_box(spark, data_dir))


def points_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games in which a team's score was a high or low outlier."""
    return dashboard.find_outlier_games(match_box(spark, data_dir))


def approx_points_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of each team's points per game."""
    return dashboard.approximate_quartiles(match_box(spark, data_dir))


def player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player led their team in each metric."""
    return dashboard.count_leads_by_metric(match_box(spark, data_dir))


def top_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight players with the most leads across all metrics."""
    return dashboard.rank_players_by_impact(match_box(spark, data_dir))


def team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent best scorers per team and season."""
    return dashboard.rank_best_scorers_by_team(
        _results(Feed(spark, data_dir), "season")
    )


def team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the results by team and season, with subtotals and a grand total."""
    return dashboard.build_season_rollup(_results(Feed(spark, data_dir), "season"))
