"""Spark session helpers and recommended settings for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# JSON allows duplicate keys. With this enabled, Spark keeps the last value instead of failing.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_SETTINGS = {
    DUPLICATE_KEYS_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("courtledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def parses_json(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to allow duplicate JSON keys by default in any session.

    The setting only applies during the call, so the query must finish parsing before it returns.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with default_settings(spark, {DUPLICATE_KEYS_SETTING: "true"}):
            return query(spark, *args, **kwargs)

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(schema.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure.

    Each action inherits the caller's job properties and context variables.
    """
    thread_targets = map(inheritable_thread_target(spark), actions)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
