"""Forecasting models trained on seasons before a cutoff and applied to seasons from the cutoff on.

Every feature is a mean over strictly earlier dates, which prevents same-day data leakage.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    unix_date,
    zip_with,
)

from courtledger.operators.groups import join_back
from courtledger.plans.games import get_team_games
from courtledger.reports.players import player_games
from courtledger.workspace import materialize

_RECENT_DAYS = 21
_REG_PARAM = 0.01
_TAIL_QUANTILE = 0.02
_PROBABILITY_RANGE = (0.01, 0.99)


def _clip(value: Column, bounds: tuple[float, float]) -> Column:
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))


def _clip_outliers(df: DataFrame, column: str, first_season: int) -> Column:
    """Return `column` with outliers clipped to bounds derived from the training seasons.

    Extreme values are more likely feed errors than real performances. The bounds extend the
    training data's inter-quantile range by half its width on each side.
    """
    train_df = df.filter(col("season") < first_season)
    low, high = train_df.agg(
        percentile(column, [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE])
    ).first()[0] or (0, 0)
    value = col(column).cast("double")
    padding = (high - low) / 2
    return _clip(value, (low - padding, high + padding)) if padding else value


def _compute_form_features(
    df: DataFrame, key: str, value: Column, prior_games: float
) -> DataFrame:
    """Compute means of `value` over earlier dates per `key`, season and date, shrunk towards zero.

    Rows are pre-aggregated by day, so the calendar bounds the window size even for a hot key.
    """
    daily_totals = df.groupBy(key, "season", "game_date").agg(
        F.sum(value).alias("total"), count("*").alias("games")
    )

    def trailing_mean(
        window: WindowSpec, start: int = Window.unboundedPreceding
    ) -> Column:
        trailing_window = window.orderBy(unix_date("game_date")).rangeBetween(start, -1)
        mean = F.sum("total").over(trailing_window) / (
            F.sum("games").over(trailing_window) + prior_games
        )
        return coalesce(mean, lit(0.0))

    form = array(
        trailing_mean(Window.partitionBy(key)),
        trailing_mean(Window.partitionBy(key), start=-_RECENT_DAYS),
        trailing_mean(Window.partitionBy(key, "season")),
    )
    # Force a sort-merge join: this grows with the games, but Spark underestimates it and would broadcast it.
    return daily_totals.select(key, "season", "game_date", form.alias("form")).hint(
        "merge"
    )


def predict_home_wins(games: DataFrame, first_season: int) -> DataFrame:
    """Predict the home win probability for every decided game from `first_season` on.

    Fits a logistic regression on the differences between the two teams' all-time, three-week and
    season-to-date mean margins. Falls back to 0.5 when there is no training data.
    """
    team_games = materialize(get_team_games(games))
    form = _compute_form_features(
        team_games,
        "team_id",
        _clip_outliers(team_games, "margin", first_season),
        prior_games=8,
    )
    opponent_form = form.withColumnsRenamed(
        {"team_id": "opponent_id", "form": "opposing_form"}
    )
    form_diff = zip_with(
        "form", "opposing_form", lambda team, opponent: team - opponent
    )
    features_df = materialize(
        team_games.filter("is_home")
        .transform(join_back, form, ["team_id", "season", "game_date"])
        .transform(join_back, opponent_form, ["opponent_id", "season", "game_date"])
        .select(
            "game_id", "season", "won", array_to_vector(form_diff).alias("features")
        )
    )
    train_df = features_df.filter(col("season") < first_season)
    forecast_df = features_df.filter(col("season") >= first_season)
    probability = lit(0.5)
    if not train_df.isEmpty():
        labelled_df = train_df.withColumn("label", col("won").cast("double"))
        model = LogisticRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-4
        ).fit(labelled_df)
        forecast_df = model.transform(forecast_df)
        probability = vector_to_array("probability")[1]
    return forecast_df.select(
        "game_id",
        col("won").alias("home_won"),
        _clip(probability, _PROBABILITY_RANGE).alias("home_win_probability"),
    )


def forecast_player_points(stats: DataFrame, first_season: int) -> DataFrame:
    """Return predicted and actual points for stat lines with known points from `first_season` on.

    Fits a linear regression on the player's career, three-week and season-to-date deviations from
    the overall training mean. Falls back to the career mean when there is no training data.
    """
    required_cols = ["season", "game_date", "pts"]
    stat_lines = materialize(
        player_games(stats, having=required_cols).select(
            "player_id", "game_id", *required_cols
        )
    )
    stat_lines = stat_lines.withColumn(
        "label", _clip_outliers(stat_lines, "pts", first_season)
    )
    is_training = col("season") < first_season
    train_mean = stat_lines.filter(is_training).agg(avg("label")).first()[0]
    form = _compute_form_features(
        stat_lines, "player_id", col("label") - (train_mean or 0), prior_games=1
    )
    features_df = materialize(
        join_back(stat_lines, form, ["player_id", "season", "game_date"])
    )
    features_df = features_df.withColumn("features", array_to_vector("form"))
    forecast_df = features_df.filter(~is_training)
    prediction = col("form")[0]
    if train_mean is not None:
        model = LinearRegression(regParam=_REG_PARAM).fit(
            features_df.filter(is_training)
        )
        forecast_df = model.transform(forecast_df)
        prediction = col("prediction")
    return forecast_df.select(
        "player_id", "game_id", "pts", prediction.alias("predicted_pts")
    )
