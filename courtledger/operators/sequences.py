"""Running aggregates, consecutive runs and rolling windows over each key's ordered rows.

A window partitioned by key sorts all rows of a key in one task, which does not scale under skew,
such as one team playing a third of all games. These operators range-partition the rows into evenly
sized slices, so that a hot key spans many slices. Windows are evaluated within a slice, and one
summary row per key and slice carries values across slice boundaries.

`order_by` is always ascending and must uniquely identify each row within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from courtledger.operators.groups import join_back
from courtledger.workspace import materialize, spool

_SLICE_COLUMN = "_slice"
_IS_ROW_COLUMN = "_is_row"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` that gives the same result when applied to partial results."""

    aggregate: Callable[[str], Column]
    value: Column


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(F.sum, value)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(F.max, value)


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition `rows` and add the partition id as the slice column.

    Boundaries can differ between executions, so materialize the result before reading it twice.
    """
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add each row's 1-based `position` within its key, and `aggregates` over the preceding rows.

    An aggregate is null where no preceding row has a value.
    """
    aggregates = {**aggregates, "position": total(lit(1))}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg.aggregate(name).over(preceding)
            for name, agg in aggregates.items()
        }

    sliced = materialize(_assign_slices(rows, keys, order_by))
    values = sliced.withColumns({name: agg.value for name, agg in aggregates.items()})
    # Seed each slice with an extra first row that aggregates the key's preceding slices.
    seed_rows = (
        values.groupBy(*keys, _SLICE_COLUMN)
        .agg(*[agg.aggregate(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
        )
        .dropna(subset=["position"])
    )
    return (
        values.withColumn(_IS_ROW_COLUMN, lit(True))
        .unionByName(
            seed_rows.withColumn(_IS_ROW_COLUMN, lit(False)), allowMissingColumns=True
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
                    _IS_ROW_COLUMN, *order_by
                )
            )
        )
        .filter(_IS_ROW_COLUMN)
        .withColumn("position", coalesce("position", lit(0)) + 1)
        .drop(_IS_ROW_COLUMN, _SLICE_COLUMN)
    )


def _find_partial_runs(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Find the runs within each slice, numbered from 1 per key and slice in the `piece` column."""
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN)
    row_window = slice_window.orderBy(*order_by)
    run_window = slice_window.orderBy("piece")
    continues_run = (row_number().over(row_window) > 1) & equal_null(
        lag(value_col).over(row_window), value_col
    )
    sort_key = struct(*order_by)
    return (
        _assign_slices(rows.select(*keys, *order_by, value_col), keys, order_by)
        .withColumn("starts", ~continues_run)
        .withColumn("piece", count_if("starts").over(row_window))
        .groupBy(*keys, _SLICE_COLUMN, "piece", value_col)
        .agg(
            count("*").alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .withColumn("previous_value", lag(value_col).over(run_window))
        .withColumn("next", lead("first").over(run_window))
    )


def _compute_slice_boundaries(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the run number offset, preceding value and next slice's start for each key and slice."""
    key_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    continues_run = (row_number().over(key_window) > 1) & equal_null(
        "value_before", "opening"
    )
    return (
        partial_runs.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            count("*").alias("pieces"),
            F.min("first").alias("start"),
            min_by(value_col, "piece").alias("opening"),
            max_by(value_col, "piece").alias("closing"),
        )
        .withColumn("value_before", lag("closing").over(key_window))
        .withColumn("new_runs", col("pieces") - continues_run.cast("int"))
        .select(
            *keys,
            _SLICE_COLUMN,
            (F.sum("new_runs").over(key_window) - col("pieces")).alias("runs_before"),
            "value_before",
            lead("start").over(key_window).alias("start_after"),
        )
    )


def find_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same `value_col`.

    Each row has the keys, the value, `run` (1-based), `length` and `previous_value`, plus structs of
    the `order_by` columns for the run's `first` and `last` rows and the `next` row after it.
    """
    partial_runs = materialize(_find_partial_runs(rows, keys, order_by, value_col))
    previous_value = when(col("piece") == 1, col("value_before")).otherwise(
        col("previous_value")
    )
    return (
        join_back(
            partial_runs,
            _compute_slice_boundaries(partial_runs, keys, value_col),
            [*keys, _SLICE_COLUMN],
        )
        .groupBy(*keys, (col("runs_before") + col("piece")).alias("run"), value_col)
        .agg(
            F.sum("length").alias("length"),
            min_by(previous_value, _SLICE_COLUMN).alias("previous_value"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by(coalesce("next", "start_after"), _SLICE_COLUMN).alias("next"),
        )
    )


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: int,
    aggregates: Mapping[str, Column],
    spans_per_block: int = 1000,
) -> DataFrame:
    """Add `aggregates` over the last `span` rows of each key, including the current row.

    A key's rows are split into blocks, and each block's trailing rows are replicated into the next.
    """
    block_size = span * spans_per_block
    index = col("position") - 1
    source_block = floor(index / block_size)
    last_block = floor((index + span - 1) / block_size)
    window = (
        Window.partitionBy(*keys, "_block").orderBy("position").rowsBetween(1 - span, 0)
    )
    return (
        with_preceding_aggregates(rows, keys, order_by)
        .withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_block") == source_block)
        .drop("_block", "position")
    )


def with_rank_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `higher` and `equal`, counting the group's rows with a greater and an equal `value_col`.

    `rows` is read twice.
    """
    value_counts = rows.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    negated = value_counts.withColumn("_negated", -col(value_col))
    rank_counts = with_preceding_aggregates(
        negated, keys, ["_negated"], higher=total(col("equal"))
    )
    rank_counts = rank_counts.select(*keys, value_col, "higher", "equal").fillna(
        {"higher": 0}
    )
    return join_back(rows, spool(rank_counts), [*keys, value_col])
