"""Approximate aggregates from mergeable sketches, whose size does not grow with the feed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from courtledger.plans.box_scores import unpivot_leaders, find_team_leaders

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_PRECISION = 14
_SKETCH_COLUMNS = {"players": "player_id", "games": "game_id"}

# The error of a frequent-items sketch with m counters is at most this multiple of N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def build_monthly_sketches(stats: DataFrame) -> DataFrame:
    """Count delivered rows and build HyperLogLog sketches of players and games per game month."""
    return (
        stats.filter(col("game_date").isNotNull())
        .groupBy(trunc("game_date", "month").alias("month_start"))
        .agg(
            count("*").alias("deliveries"),
            *[
                hll_sketch_agg(id_column, _HLL_PRECISION).alias(name)
                for name, id_column in _SKETCH_COLUMNS.items()
            ],
        )
    )


def estimate_coverage(monthly_sketches: DataFrame) -> DataFrame:
    """Sum delivered rows and estimate distinct players and games by month, year and overall."""
    aggregates = [
        coalesce(F.sum("deliveries"), lit(0)).alias("deliveries"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ],
    ]

    def build_period(grain: str) -> Column:
        start = trunc("month_start", grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    period_totals = (
        monthly_sketches.select(
            "*", inline(array(build_period("month"), build_period("year")))
        )
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
    overall_totals = monthly_sketches.agg(lit("all").alias("grain"), *aggregates)
    return period_totals.unionByName(overall_totals, allowMissingColumns=True)


def estimate_frequent_leaders(
    stat_lines: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find players with more than `min_share` of all category leads, using a fixed-size sketch.

    Each estimated share is within `min_share / 4` of the true value. A threshold of three quarters
    of `min_share` therefore includes every player above `min_share` and none below half of it.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(1 / (min_share / 2))
    sketch = call_function("approx_top_k", col("player"), lit(top_k), lit(num_counters))
    return (
        unpivot_leaders(find_team_leaders(stat_lines))
        .agg(sketch.alias("top"), count("*").alias("all_leads"))
        .select(inline("top").alias("player", "leads"), "all_leads")
        .filter(col("leads") > col("all_leads") * (min_share * 3 / 4))
    )
