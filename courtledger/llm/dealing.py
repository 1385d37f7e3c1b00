"""Partition texts into groups that each fit in a task, even when duplicate rows cause skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from courtledger.llm.frames import stored

_ROW_OVERHEAD_BYTES = 32


def choose_partition_count(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return a partition count high enough to meet `target_size` and keep all cores busy."""
    return max(
        math.ceil(total_size / target_size), 4 * spark.sparkContext.defaultParallelism
    )


def compute_size_stats(texts: DataFrame, overhead_bytes: int, *keys: str) -> DataFrame:
    """Return the row count (`rows`), total bytes (`size`) and duplicate skew (`flood`) by `keys`.

    A row's size is its text length in bytes plus `overhead_bytes`. `flood` is the largest number
    of bytes added by the duplicates of any single row.
    """
    size = (octet_length("text") + overhead_bytes).alias("size")
    row_counts = texts.groupBy(*keys, xxhash64(*texts.columns), size).count()
    return row_counts.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        F.sum(col("count") * col("size")).alias("size"),
        F.max((col("count") - 1) * col("size")).alias("flood"),
    )


def with_distribution_key(texts: DataFrame, is_skewed: bool) -> DataFrame:
    """Add the distribution key `lot`: a hash of the row, or of a generated id if `is_skewed`.

    A row hash cannot separate identical rows. Generated ids can, but are nondeterministic, so they
    are materialised to give retried tasks the same keys.
    """
    if is_skewed:
        return stored(texts.withColumn("lot", xxhash64(monotonically_increasing_id())))
    return texts.withColumn("lot", xxhash64(*texts.columns))


def partition_into_chunks(texts: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return `texts` repartitioned by a new `chunk` column, and the number of chunks.

    Computes sizes eagerly. Duplicate texts are spread across chunks, as are heavily repeated rows.
    """
    stats = compute_size_stats(texts, _ROW_OVERHEAD_BYTES).fillna(0).first()
    num_chunks = choose_partition_count(texts.sparkSession, stats.size, chunk_bytes)
    keyed_texts = with_distribution_key(texts, stats.flood > chunk_bytes)
    chunk = pmod("lot", lit(num_chunks)).alias("chunk")
    return keyed_texts.select(*texts.columns, chunk).repartition("chunk"), num_chunks
