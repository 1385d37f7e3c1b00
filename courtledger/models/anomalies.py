"""Anomaly detection that ranks delivered stat lines by how likely they are to be feed errors.

The model estimates each field's distribution conditional on one other field: points given field
goals made, field goals made given attempts, and the other counts given minutes played. It uses
quantiles, which are robust to the errors themselves. A field's anomaly score is its negative
log-likelihood. An error usually corrupts one field, whereas an unusual game shifts them all
slightly, so a line's score is the maximum of its field scores.
"""

import json
import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    element_at,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    percentile,
    posexplode,
    sqrt,
    struct,
    substring_index,
    when,
)

from courtledger.operators.sequences import with_rank_counts
from courtledger.session import default_settings
from courtledger.workspace import materialize

# Maps each fitted parameter to a small lookup table with one row per field and one column per bin.
Model = Mapping[str, np.ndarray]

# Maps each scored field to the field it is conditioned on.
_CONDITIONING_FIELDS = {
    "minutes": "fga",
    "fga": "minutes",
    "fgm": "fga",
    "pts": "fgm",
    "reb": "minutes",
    "ast": "minutes",
    "blk": "minutes",
    "stl": "minutes",
}
_FIELDS = list(_CONDITIONING_FIELDS)
_ID_COLUMNS = ["stat_id", "fetched_at", "game_id", "team_id", "player_id"]

# The conditioning field is binned by twice its square root. From about this bin on, bin width grows
# in proportion to the value, so a few hundred bins cover all non-negative bigint values.
_BIN_SCALE = 24
_UNKNOWN_BIN = math.ceil(_BIN_SCALE * math.asinh(2 * math.sqrt(2**63) / _BIN_SCALE))

# A bin with fewer samples may hold only errors, so it falls back to the field's overall quantiles.
_MIN_SAMPLES = 30

# After a square-root transform, counts have a standard deviation of about 0.5 regardless of mean.
_MIN_SPREAD = 0.5
_INTERDECILE_RANGE_STDDEVS = 2.563
_IMPOSSIBLE_VALUE_SCORE = 50.0

# Whole-stage codegen would fuse scoring into a method too large to JIT-compile, and far slower.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _bin_index(field: str) -> Column:
    conditioning_col = col(_CONDITIONING_FIELDS[field])
    bin_index = (_BIN_SCALE * asinh(2 * sqrt(conditioning_col) / _BIN_SCALE)).cast(
        "int"
    )
    return when(conditioning_col >= 0, bin_index).otherwise(_UNKNOWN_BIN)


def _map_fields(column_fn: Callable[[str], Column]) -> Column:
    return array(*map(column_fn, _FIELDS))


def deduplicate_stat_lines(player_stats: DataFrame) -> DataFrame:
    """Select the id columns and scored fields of each delivery, and drop duplicate rows."""
    minutes = substring_index("time_played", ":", 1).try_cast("bigint")
    return (
        player_stats.withColumns({"stat_id": col("id"), "minutes": minutes})
        .select(*_ID_COLUMNS, *_FIELDS)
        .distinct()
    )


def _compute_baselines(stat_lines: DataFrame) -> DataFrame:
    """Compute the median (`typical`), `spread` and smoothed null rate (`missing`) per field and bin."""
    observations = _map_fields(
        lambda field: struct(_bin_index(field).alias("bin"), col(field).alias("value"))
    )
    value_counts = (
        stat_lines.select(posexplode(observations).alias("field", "observed"))
        .groupBy("field", "observed.bin", "observed.value")
        .count()
    )
    value, count = col("value"), col("count")
    quantiles = percentile(when(value >= 0, value), [0.1, 0.5, 0.9], count)
    null_count = F.sum(when(value.isNull(), count).otherwise(0))
    p10, median, p90 = (coalesce("in_bin", "overall")[index] for index in range(3))
    spread = (sqrt(p90) - sqrt(p10)) / _INTERDECILE_RANGE_STDDEVS
    return (
        value_counts.groupBy("field", "bin")
        .agg(
            when(F.sum(count) - null_count >= _MIN_SAMPLES, quantiles).alias("in_bin"),
            ((null_count + 1) / (F.sum(count) + 2)).alias("missing"),
        )
        .join(value_counts.groupBy("field").agg(quantiles.alias("overall")), "field")
        .withColumns({"typical": median, "spread": greatest(spread, lit(_MIN_SPREAD))})
        .fillna({"typical": 0})
    )


def fit_anomaly_model(stat_lines: DataFrame) -> Model:
    """Fit the model on `deduplicate_stat_lines` output. In empty bins, any large value scores high."""
    defaults = {"typical": 0.0, "spread": 1.0, "missing": 0.5}
    model = {
        name: np.full((len(_FIELDS), _UNKNOWN_BIN + 1), defaults[name])
        for name in defaults
    }
    for baseline in (
        _compute_baselines(stat_lines).select("field", "bin", *model).collect()
    ):
        for name, table in model.items():
            table[baseline.field, baseline.bin] = baseline[name]
    return model


def _is_impossible(field: str) -> Column:
    """Flag negative counts, fewer attempts than shots made, or under two points per shot made."""
    lower_bounds = {"fga": col("fgm"), "pts": col("fgm") * 2.0}
    return col(field) < greatest(lit(0), lower_bounds.get(field, lit(0)))


def score_stat_lines(stat_lines: DataFrame, model: Model) -> DataFrame:
    """Return each line's `score` and most anomalous field, with its delivered and typical values."""

    def lookup_param(table: np.ndarray, field: str) -> Column:
        bin_values_json = lit(json.dumps(table[_FIELDS.index(field)].tolist()))
        return get(from_json(bin_values_json, "array<double>"), f"bin_{field}")

    def score_field(field: str) -> Column:
        residual = sqrt(field) - lookup_param(np.sqrt(model["typical"]), field)
        residual_score = (
            residual * residual * lookup_param(0.5 / model["spread"] ** 2, field)
        )
        return (
            when(isnull(field), lookup_param(-np.log(model["missing"]), field))
            .when(_is_impossible(field), _IMPOSSIBLE_VALUE_SCORE)
            .otherwise(
                residual_score + lookup_param(-np.log(1 - model["missing"]), field)
            )
        )

    def select_for_worst_field(column_fn: Callable[[str], Column]) -> Column:
        return element_at(_map_fields(column_fn), col("worst"))

    return (
        stat_lines.withColumns({f"bin_{field}": _bin_index(field) for field in _FIELDS})
        .withColumn("surprises", _map_fields(score_field))
        .withColumn("score", array_max("surprises"))
        .withColumn("worst", array_position("surprises", col("score")).cast("int"))
        .select(
            *_ID_COLUMNS,
            "score",
            select_for_worst_field(lit).alias("suspect_field"),
            select_for_worst_field(col).alias("delivered"),
            select_for_worst_field(
                lambda field: lookup_param(model["typical"], field)
            ).alias("typical"),
        )
    )


def rank_anomalies(player_stats: DataFrame) -> DataFrame:
    """Fit the model on all distinct deliveries and rank them, with `place` 1 the most anomalous.

    Tied scores share a rank.
    """
    stat_lines = materialize(deduplicate_stat_lines(player_stats))
    model = fit_anomaly_model(stat_lines)
    with default_settings(stat_lines.sparkSession, _CODEGEN_CONF):
        scored = materialize(score_stat_lines(stat_lines, model))
    rank = (col("higher") + 1).alias("place")
    return with_rank_counts(scored, [], "score").select(rank, *scored.columns)
