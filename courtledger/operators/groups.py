"""Top-N selection, deduplication and skew-tolerant joins of group aggregates to their rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

# Groups up to this size never count as skewed, however small the table is.
_SMALL_GROUP_THRESHOLD = 1000
_FEWEST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 1_000_000
# A 2 MiB filter rejects over 98% of non-matching rows for up to a million keys.
_BLOOM_FILTER_WORDS = 2**18


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `limit` rows per group, with a one-based rank in the column named by `place`.

    Spark pushes rank limits (up to 1000 by default) into each map task, before the shuffle. Each
    task therefore shuffles at most `limit` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(place, rank).filter(col(place) <= limit)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str = "version"
) -> DataFrame:
    """Deduplicate by key, keeping the highest `version`. Nulls are not filled from older rows."""
    return get_top_n_per_group(rows, keys, [desc(version)], 1, place="_age").drop(
        "_age"
    )


def get_top_n(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows overall with a one-based `place`, ranking only after the limit."""
    rank = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def join_back(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the per-group `summary` to `rows` on `keys` using null-safe equality.

    Aggregating and joining back replaces a whole-partition window, which would sort a hot key in
    one task. Adaptive query execution only splits a skewed partition if no upstream or downstream
    operator shares the join's shuffles, which the null-safe condition ensures.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a null-safe left semi join on all columns of `keys_df`. Hot keys can be split."""
    return join_back(rows, keys_df, keys_df.columns, "left_semi")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Approximate `semi_join` without shuffling `rows`, keeping all matches and some false positives.

    Only a bounded-size Bloom filter is broadcast. The false positive rate grows with `keys_df`.
    """
    keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys_df.columns]
    key_hash = xxhash64(*keys)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 48)
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = [word_index == col("_word"), mask.bitwiseAND(col("_bits")) == mask]
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def not_matching(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Apply a null-safe left anti join on all columns of `unwanted`; the complement of `semi_join`."""
    return join_back(rows, unwanted, unwanted.columns, "left_anti")


@dataclass(frozen=True)
class GroupingStrategy:
    """Skew-aware strategy for grouping by `keys`; `balanced` means every group fits in one task.

    Balanced groups are shuffled once, and later per-group steps reuse that partitioning. With
    skewed groups, each step reduces its rows before its own shuffle. The results are identical.
    """

    keys: Sequence[str]
    balanced: bool
    total: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Eagerly scan only the keys to detect skew: a large group exceeding the mean rows per task."""
        group_sizes = rows.groupBy(*keys).count()
        max_size, total = (
            group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            keys,
            balanced=max_size <= max(total / num_partitions, _SMALL_GROUP_THRESHOLD),
            total=total,
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the grouping keys, unless they are skewed."""
        return rows.repartition(*self.keys) if self.balanced else rows

    def gather_in_order(self, rows: DataFrame) -> DataFrame:
        """Like `gather`, but range-partition, deriving the partition count from `total` rows."""
        if not self.balanced:
            return rows
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            1,
            min(shuffle_partitions, self.total / _FEWEST_TASK_ROWS),
            self.total / _MOST_TASK_ROWS,
        )
        return rows.repartitionByRange(math.ceil(num_partitions), *self.keys)

    def join(self, rows: DataFrame, summary: DataFrame, how: str) -> DataFrame:
        """Join the per-group `summary` to `rows`. Join keys must not be null."""
        if self.balanced:
            return rows.join(summary.hint("merge"), list(self.keys), how)
        return join_back(rows, summary, self.keys, how)

    def annotate(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add the group-level `aggregates` as columns on every row."""
        if self.balanced:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return join_back(rows, rows.groupBy(*self.keys).agg(*agg_exprs), self.keys)


def colocate_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` for downstream per-key steps, unless skewed. Scans the keys eagerly."""
    return GroupingStrategy.measure(rows, keys).gather(rows)
