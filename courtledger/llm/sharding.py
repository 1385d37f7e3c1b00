"""Range partitioning into shards of nearly equal byte size, using sampled split points.

Rows are sampled in proportion to their size, and their keys split the key space into many narrow
ranges. Exact range sizes are computed, and oversized ranges are resampled at a higher rate until
none remain. The split points closest to the byte quantiles then become the shard boundaries.

The sample size depends on the number of shards and the tolerance, not on the corpus size. Rows
are numbered within each range, so no task sorts a whole shard.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courtledger.llm.frames import stored, text_or_empty
from courtledger.operators.groups import join_back

_OVERSAMPLING = 4
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.01,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `shard`, `slot` (gapless index) and `carry` columns.

    The size is the text's UTF-8 length plus one, so a null or empty text has size 1. A shard's size
    deviates from the mean by at most `tolerance` times the mean, or by the longest text if that is
    larger. Shards and slots are ordered by `key` and then by id, nulls first. The default key, a
    hash of the text, shuffles the corpus deterministically. Rows with the same key share a shard
    unless together they exceed the tolerance. Duplicate rows each get a slot. With fewer rows than
    shards, some shards stay empty.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("Give at least one shard and a positive tolerance.")
    carry = carry or {}
    records = stored(
        docs.select(
            "doc_id",
            (xxhash64(text_or_empty()) if key is None else key).alias("key"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            monotonically_increasing_id().alias("serial"),
            *[value.alias(f"carried_{name}") for name, value in carry.items()],
        )
    )
    row_count, total_size = records.agg(F.count("*"), F.sum("size")).first()
    # A range is full at a load of 1. Factor in row count so that many empty texts cannot skew a task.
    fraction = greatest(col("size") / (total_size or 1), lit(1 / (row_count or 1)))
    records = _with_sort_position(
        records.withColumn("load", fraction * (num_shards / tolerance))
    )
    with_ranges, range_stats = _split_oversized_ranges(records)

    shard, first_slot = (
        lit(values)[col("range")]
        for values in _assign_ranges_to_shards(range_stats, num_shards)
    )
    range_row_number = row_number().over(
        Window.partitionBy("range").orderBy("key", "doc_id", "serial")
    )
    return with_ranges.select(
        "doc_id",
        "size",
        shard.cast("int").alias("shard"),
        (first_slot + range_row_number - 1).alias("slot"),
        *[col(f"carried_{name}").alias(name) for name in carry],
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: Column | None = None
) -> None:
    """Write a new Parquet table partitioned by `shard`, with `slot` and `document` columns.

    A large shard spans multiple files, each holding a contiguous, sorted range of slots.
    """
    sharded = stored(
        assign_shards(docs, num_shards, key, carry={"document": struct("*")})
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.select("shard", "slot", "document").write.partitionBy("shard").parquet(
        path
    )


def _with_sort_position(records: DataFrame) -> DataFrame:
    """Add `position`, the range-partitioning key, with tiebreakers only for skewed keys."""
    skewed_keys = (
        records.groupBy("key").agg((F.sum("load") > 1).alias("heavy")).filter("heavy")
    )
    tiebreakers = [
        when(col("heavy"), col(name)).alias(name) for name in ("doc_id", "serial")
    ]
    flagged = join_back(records, stored(skewed_keys), ["key"], "left")
    return flagged.withColumn("position", struct("key", *tiebreakers))


def _split_oversized_ranges(records: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Split until no range is oversized; return `records` with `range`, and per-range stats."""
    to_split = records
    split_points = records.select("position").limit(0)
    for attempt in count(1):
        # Only heavily duplicated rows need a third attempt. The first two are layout-independent.
        sample_hash = xxhash64(
            "key", "doc_id", "serial" if attempt > 2 else "size", lit(attempt)
        )
        sample_prob = col("load") * _OVERSAMPLING ** min(attempt, 3)
        sample = to_split.filter(sample_hash / 2.0**64 + 0.5 < sample_prob).select(
            "position"
        )
        split_points = stored(split_points.union(sample).distinct())

        with_ranges = _assign_ranges(records, split_points)
        is_oversized = (F.sum("load") > 1) & (
            F.min(xxhash64("position")) < F.max(xxhash64("position"))
        )
        agg_exprs = (
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            is_oversized.alias("overfull"),
        )
        range_stats = sorted(with_ranges.groupBy("range").agg(*agg_exprs).collect())
        oversized_ranges = np.array(
            [stats.range for stats in range_stats if stats.overfull], np.int32
        )
        if not len(oversized_ranges):
            return with_ranges, range_stats
        to_split = with_ranges.filter(
            array_contains(lit(oversized_ranges), col("range"))
        )


def _assign_ranges(records: DataFrame, split_points: DataFrame) -> DataFrame:
    """Add `range`, the number of split points at or before `position`, using binary search."""
    json_expr = to_json(
        sort_array(collect_list("position")), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    num_bounds, bounds_json = split_points.agg(F.count("*"), json_expr).first()
    bounds_schema = ArrayType(split_points.schema["position"].dataType)
    bounds = from_json(lit(bounds_json), bounds_schema, _MICROSECOND_TIMESTAMP_OPTIONS)

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(bounds, index + step - 1) <= col("position")
        return when(can_advance, index + step).otherwise(index)

    steps = lit([2**power for power in range(num_bounds.bit_length(), -1, -1)])
    return records.withColumn("range", aggregate(steps, lit(0), advance))


def _assign_ranges_to_shards(range_stats: list[Row], num_shards: int) -> np.ndarray:
    """Return the shard containing each range's byte midpoint, and the range's first slot in it."""
    assignments = np.zeros(
        (2, range_stats[-1].range + 1 if range_stats else 1), np.int64
    )
    total_size = sum(stats.size for stats in range_stats)
    byte_offset = 0
    rows_per_shard = Counter()
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_size)
        assignments[:, stats.range] = shard, rows_per_shard[shard]
        rows_per_shard[shard] += stats.rows
        byte_offset += stats.size
    return assignments
