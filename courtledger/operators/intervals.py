"""Operators on validity intervals `[valid_from, valid_to)`; a null `valid_to` is open-ended.

By default, even a single key's rows are distributed across tasks, which takes several shuffles.
Pass `few=True` if every key is known to have few rows. Each key is then processed in one task,
with no shuffle if its rows are already colocated. Both modes produce the same intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lag,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from courtledger.operators.groups import join_back
from courtledger.operators.sequences import (
    MergeableAggregate,
    with_preceding_aggregates,
)
from courtledger.workspace import spool

VALIDITY_COLUMNS = ["valid_from", "valid_to"]


def with_valid_to(rows: DataFrame, keys: Sequence[str], few: bool = False) -> DataFrame:
    """Set `valid_to` to the key's next `valid_from` and add `position`, where 1 is the latest row."""
    if few:
        window = Window.partitionBy(*keys).orderBy(desc_nulls_first("valid_from"))
        window_exprs = {"valid_to": lag("valid_from"), "position": row_number()}
        return rows.withColumns(
            {name: expr.over(window) for name, expr in window_exprs.items()}
        )
    with_sort_key = rows.withColumn("_age", -unix_micros("valid_from"))
    intervals = with_preceding_aggregates(
        with_sort_key,
        keys,
        ["_age"],
        valid_to=MergeableAggregate(F.min, col("valid_from")),
    )
    return intervals.drop("_age")


def aggregate_over_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    few: bool = False,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Split each key's timeline at every interval boundary and aggregate the rows in each period.

    Returns one row per key, period and `group_cols` value. Instead of being exploded into every
    period, a row is decomposed into aligned blocks of 1, 2, 4, ... periods, as in a segment tree.
    Each period merges the blocks covering it. A key with n rows costs O(n log n), across many tasks.
    """

    def aggregate_by(df: DataFrame, *extra_keys: str) -> DataFrame:
        agg_exprs = [
            agg.aggregate(name).alias(name) for name, agg in aggregates.items()
        ]
        return df.groupBy(*keys, *group_cols, *extra_keys).agg(*agg_exprs)

    value_exprs = [agg.value.alias(name) for name, agg in aggregates.items()]
    if few:
        return aggregate_by(
            _explode_intervals(
                rows.select(*keys, *group_cols, *value_exprs, *VALIDITY_COLUMNS), keys
            ),
            *VALIDITY_COLUMNS
        )

    boundaries = rows.select(
        *keys, explode(array_compact(array(*VALIDITY_COLUMNS))).alias("valid_from")
    )
    periods = spool(with_valid_to(boundaries.distinct(), keys))
    for endpoint, name in zip(VALIDITY_COLUMNS, ("_high", "_low")):
        positions = periods.select(*keys, "valid_from", "position").toDF(
            *keys, endpoint, name
        )
        rows = join_back(rows, positions, [*keys, endpoint], "left")

    aligned_blocks = _split_into_aligned_blocks(zeroifnull("_low"), col("_high"))
    block_aggs = spool(
        aggregate_by(
            rows.select(*keys, *group_cols, *value_exprs, inline(aligned_blocks)),
            "size",
            "block",
        )
    )
    block_sizes = block_aggs.select(*keys, "size").distinct()
    covering_blocks = join_back(periods, block_sizes, keys).withColumn(
        "block", F.expr("(position - 1) div size")
    )
    return aggregate_by(
        join_back(covering_blocks, block_aggs, [*keys, "size", "block"]),
        *VALIDITY_COLUMNS
    )


def merge_adjacent_intervals(rows: DataFrame, few: bool = False) -> DataFrame:
    """Merge adjacent intervals of otherwise identical rows. Such rows must not overlap."""
    value_cols = rows.drop(*VALIDITY_COLUMNS).columns
    boundary_events = [
        struct(col(endpoint).alias("valid_from"), lit(delta).alias("_step"))
        for endpoint, delta in zip(VALIDITY_COLUMNS, (1, -1))
    ]
    changes = (
        rows.select(*value_cols, inline(array(*boundary_events)))
        .groupBy(*value_cols, "valid_from")
        .agg(F.sum("_step").alias("_step"))
        .filter("_step != 0 AND valid_from IS NOT NULL")
    )
    intervals = with_valid_to(changes if few else spool(changes), value_cols, few)
    return intervals.filter("_step > 0").select(*value_cols, *VALIDITY_COLUMNS)


def join_overlapping_intervals(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on `keys` and return each overlapping pair's intersection. Requires few rows per key."""
    other_df = other_df.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    pairs = join_back(rows, other_df.hint("merge"), keys).dropna(
        subset=["valid_from", "_from"]
    )
    overlap_bounds = greatest("valid_from", "_from"), least("valid_to", "_to")
    overlaps = pairs.withColumns(dict(zip(VALIDITY_COLUMNS, overlap_bounds))).drop(
        "_from", "_to"
    )
    return overlaps.filter("valid_to IS NULL OR valid_from < valid_to")


def _explode_intervals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one row per period of its key's timeline in which it is valid."""
    starts, ends = (
        collect_set(endpoint).over(Window.partitionBy(*keys))
        for endpoint in VALIDITY_COLUMNS
    )

    def is_valid_at(timestamp: Column) -> Column:
        before_end = isnull("valid_to") | (timestamp < col("valid_to"))
        return (col("valid_from") <= timestamp) & before_end

    exploded = (
        rows.withColumn("_cuts", array_union(starts, ends))
        .withColumn("_cuts", sort_array(F.filter("_cuts", is_valid_at)))
        .select("*", posexplode("_cuts").alias("_place", "_from"))
    )
    period_end = coalesce(get("_cuts", col("_place") + 1), "valid_to")
    return exploded.withColumns(
        {"valid_from": col("_from"), "valid_to": period_end}
    ).select(rows.columns)


def _split_into_aligned_blocks(low: Column, high: Column) -> Column:
    """Split `[low, high)` into maximal aligned blocks, returning each `size` and `block` index."""

    def get_boundary_blocks(level: Column) -> Column:
        size = F.pow(lit(2), level).cast("bigint")
        start = ceil(low / size)
        end = floor(high / size)
        blocks = [
            when(
                (start < end) & (boundary % 2 == 1),
                struct(size.alias("size"), index.alias("block")),
            )
            for boundary, index in ((start, start), (end, end - 1))
        ]
        return array_compact(array(*blocks))

    return flatten(
        transform(sequence(lit(0), length(F.bin(high)) - 1), get_boundary_blocks)
    )
