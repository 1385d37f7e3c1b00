"""Query entry points that run the team and player reports on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.queries import stat_dedup
from courtledger.reports import pairs, players, sketches, teams
from courtledger.sinks.parquet import write_table
from courtledger.sources.feed import Feed
from courtledger.workspace import resolve_output_folder


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's decided games, numbered, with opponent, rest days and cumulative wins."""
    return teams.build_game_log(Feed(spark, data_dir).games())


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings with each team's regular-season record and rank."""
    feed = Feed(spark, data_dir)
    return teams.compute_standings(feed.games(), feed.table("teams"))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away results per season."""
    return teams.compute_venue_splits(Feed(spark, data_dir).games())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record of every pair of teams that have played each other."""
    return teams.compute_head_to_head(Feed(spark, data_dir).games())


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's winning and losing streaks."""
    return teams.find_streaks(Feed(spark, data_dir).games())


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling ten-game form after every game."""
    feed = Feed(spark, data_dir)
    return teams.compute_rolling_form(feed.games(), feed.stats_by(["game_id"]))


def matchup_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with both teams' box-score totals and the margin."""
    feed = Feed(spark, data_dir)
    return teams.build_matchups(feed.games(), feed.stats_by(["game_id"]))


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's per-game averages by season."""
    return players.compute_season_averages(Feed(spark, data_dir).stats())


def season_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per season, league and metric."""
    feed = Feed(spark, data_dir)
    return players.rank_category_leaders(feed.stats(), feed.table("teams"))


def player_scoring_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by points per game within each season."""
    return players.compute_scoring_percentiles(Feed(spark, data_dir).stats())


def player_career_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game in which a player set a new career high in a metric."""
    return players.find_career_highs(Feed(spark, data_dir).stats())


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history, including transfers."""
    return players.find_team_stints(Feed(spark, data_dir).stats())


def double_figure_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's double-doubles and triple-doubles per season."""
    return players.count_double_figure_games(Feed(spark, data_dir).stats())


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-scoring teammate pairs per team and season."""
    return pairs.find_top_scoring_pairs(Feed(spark, data_dir).stats())


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct players and games by month, year and overall."""
    monthly_sketches = sketches.build_monthly_sketches(Feed(spark, data_dir).stats())
    stored_sketches = write_table(
        monthly_sketches, f"{resolve_output_folder(spark, output)}/monthly_summaries"
    )
    return sketches.estimate_coverage(stored_sketches)


def approx_frequent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with more than 0.1% of all category leads, with approximate counts."""
    return sketches.estimate_frequent_leaders(stat_dedup(spark, data_dir))
