"""Shared fixtures: the Spark session, sample tables and small synthetic feeds."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from courtledger.session import build_session
from courtledger.sources.feed import Feed
from tests.feeds import deliver
from tests.messy_feed import MessyFeedGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Share Spark's codegen cache across test sessions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample feeds, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, samples) -> Feed:
    """Return a sample feed that is large enough for model training."""
    return Feed(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Feed:
    return Feed(
        spark,
        deliver(
            tmp_path_factory.mktemp("messy"), **MessyFeedGenerator(seed=1).tables()
        ),
    )


@pytest.fixture(scope="session")
def feed_of(spark, tmp_path_factory) -> Callable[..., Feed]:
    """Return a factory that builds a feed from rows per table. Omitted tables are empty."""
    return lambda **tables: Feed(
        spark, deliver(tmp_path_factory.mktemp("feed"), **tables)
    )
