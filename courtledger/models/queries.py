"""Query entry points that run the models on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.models import (
    anomalies,
    forecasts,
    margins,
    plus_minus,
    profiles,
    ratings,
)
from courtledger.reports.queries import matchup_box
from courtledger.sources.feed import Feed

FIRST_FORECAST_SEASON = 2023


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season based on its margins and opponent strength."""
    return ratings.compute_strength_ratings(Feed(spark, data_dir).games())


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating across all seasons."""
    return ratings.compute_elo_ratings(Feed(spark, data_dir).games())


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of teams, within which ratings are comparable."""
    return ratings.find_schedule_components(Feed(spark, data_dir).games())


def player_adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's plus-minus rating per season, adjusted for teammates and opponents."""
    feed = Feed(spark, data_dir)
    return plus_minus.compute_adjusted_plus_minus(feed.games(), feed.stats())


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players to each player by per-game stats."""
    return profiles.find_similar_players(
        profiles.build_player_profiles(Feed(spark, data_dir).stats())
    )


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five roles by points, rebounds, assists and blocks."""
    return profiles.cluster_player_roles(
        profiles.build_player_profiles(Feed(spark, data_dir).stats())
    )


def home_win_forecast(
    spark: SparkSession, data_dir: str, season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Predict each game's home win probability from `season` on, training on earlier seasons."""
    return forecasts.predict_home_wins(Feed(spark, data_dir).games(), season)


def player_points_forecast(
    spark: SparkSession, data_dir: str, season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Predict each player's points in each game from `season` on, training on earlier seasons."""
    return forecasts.forecast_player_points(Feed(spark, data_dir).stats(), season)


def margin_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the winning margin associated with each additional rebound, assist and block."""
    return margins.fit_margin_regression(matchup_box(spark, data_dir))


def stat_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all delivered stat lines by likelihood of a feed error and report the suspect field."""
    return anomalies.rank_anomalies(Feed(spark, data_dir).table("player_stats"))
