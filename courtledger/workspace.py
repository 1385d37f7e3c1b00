"""Helpers for storing intermediate data on shared storage, so that it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtledger import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_spool_scope: ContextVar[ExitStack | None] = ContextVar("spool_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which
    is removed with all in it when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="courtledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return `chosen` if given, otherwise a new unique path under the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/courtledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, for reuse or to truncate lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Unlike `spool`, this preserves partitioning."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so Spark
    broadcasts it only when it is small. A checkpoint inherits an estimate that every join inflates.
    """
    table = AppendableSpool(rows.sparkSession, rows.schema)
    table.add(rows)
    return table.read()


def bucketed_spool(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `spool`, but bucketed by `key` so that grouping or joining on it avoids a shuffle."""
    spark = rows.sparkSession
    table_name = f"courtledger_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=_allocate_spool_folder(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the bucketing, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def _allocate_spool_folder(spark: SparkSession) -> str:
    folder = resolve_output_folder(spark)
    file_system, path = filesystem.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if scope := _spool_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


class AppendableSpool:
    """An initially empty temporary Parquet table for accumulating rows across loop iterations."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self._reader = spark.read.schema(schema)
        self._path = _allocate_spool_folder(spark)

    def add(self, rows: DataFrame) -> None:
        """Eagerly append `rows` to the table."""
        rows.write.parquet(self._path, mode="append")

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self._reader.parquet(self._path)


@contextmanager
def short_lived_spools() -> Iterator[None]:
    """Delete any tables spooled inside the block as soon as it exits."""
    with ExitStack() as scope:
        scope.callback(_spool_scope.reset, _spool_scope.set(scope))
        yield
