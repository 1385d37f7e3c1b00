"""Parquet table I/O. Writers return the stored table to avoid recomputation downstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.types import StructType

from courtledger import filesystem
from courtledger.session import create_small_dataframe

OUTCOME_COLUMN = "outcome"
CLEAN = "clean"
QUARANTINE = "quarantine"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def create_partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Create a writer that emits one file per small partition and splits large ones across tasks."""
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, values: Sequence[int]
) -> None:
    """Overwrite the partitions listed in `values` with `df`, leaving all others unchanged.

    Listed partitions with no rows in `df` are emptied. `df` is read twice, so it should be
    materialized first.
    """
    writer = create_partitioned_writer(df, column).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    written_values = df.agg(collect_set(column)).first()[0]
    for value in set(values) - set(written_values):
        df.drop(column).limit(0).write.parquet(
            f"{path}/{column}={value}", mode="overwrite"
        )


def classify_outcome(is_invalid: Column) -> Column:
    """Build the partition column that labels each row as clean or quarantined."""
    return when(is_invalid, QUARANTINE).otherwise(CLEAN).alias(OUTCOME_COLUMN)


def write_with_quarantine(df: DataFrame, is_invalid: Column, path: str) -> DataFrame:
    """Write each row to exactly one of `path/outcome=clean` and `path/outcome=quarantine`.

    Both come from one pass and one commit, so they always belong to the same run.
    """
    return write_table(
        df.select("*", classify_outcome(is_invalid)), path, [OUTCOME_COLUMN]
    )


def get_quarantined_rows(classified_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a table partitioned by outcome."""
    return classified_df.filter(col(OUTCOME_COLUMN) == QUARANTINE).drop(OUTCOME_COLUMN)


def get_clean_rows(classified_df: DataFrame) -> DataFrame:
    """Return the valid rows of a table partitioned by outcome."""
    return classified_df.filter(col(OUTCOME_COLUMN) == CLEAN).drop(OUTCOME_COLUMN)
