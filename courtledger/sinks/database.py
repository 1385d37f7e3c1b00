"""JDBC writer and reader for the match results table."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from courtledger import filesystem
from courtledger.errors import FeedError

SETTINGS_PREFIX = "spark.courtledger.jdbc."

_log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3
_DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000", "fetchsize": "10000"}


@dataclass(frozen=True)
class DatabaseConfig:
    """Location and connection settings of the results table.

    `options` are additional Spark JDBC options, such as `createTableColumnTypes`, or
    `numPartitions` for the number of connections. With `truncate`, a load preserves the table's
    existing column types.
    """

    url: str
    table: str = "match_results"
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Build a config from `spark.courtledger.jdbc.*`, or return None if no URL is set."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        field_names = [
            name
            for name in ("url", "table", "driver", "user", "password")
            if name in settings
        ]
        return cls(
            **{name: settings.pop(name) for name in field_names}, options=settings
        )

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Self:
        """Build a config for an embedded Derby database, for trying things out without a server.

        Only one process can open it, so Spark must run in local mode and `folder` must be on the
        local filesystem.
        """
        context = spark.sparkContext
        scheme, _, path = filesystem.qualified(spark, folder).partition(":")
        if context.master.split("[")[0] != "local" or scheme != "file":
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
            )
        _log.warning(
            "Using an embedded database in %s, which only this process can open.", path
        )
        context.setSystemProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            f"jdbc:derby:{path};create=true",
            driver="org.apache.derby.jdbc.EmbeddedDriver",
        )

    def jdbc_options(self) -> dict[str, str]:
        """Return all options for a JDBC read or write of the table."""
        connection_options = {
            "driver": self.driver,
            "user": self.user,
            "password": self.password,
        }
        provided_options = {
            name: value
            for name, value in connection_options.items()
            if value is not None
        }
        return {
            **_DEFAULT_OPTIONS,
            "url": self.url,
            "dbtable": self.table,
            **provided_options,
            **self.options,
        }


def _query_count_and_bounds(
    spark: SparkSession, database: DatabaseConfig
) -> tuple[int, int | None, int | None]:
    """Return the table's row count and min and max match id, computed in the database."""
    match_id = _get_dialect(spark, database).quoteIdentifier("match_id")
    query = (
        f"(SELECT COUNT(*) AS row_total, MIN({match_id}) AS lowest, MAX({match_id}) AS highest "
        f"FROM {database.table}) extent"
    )
    options = {**database.jdbc_options(), "dbtable": query}
    return tuple(spark.read.load(format="jdbc", **options).first())


def load_results(results: DataFrame, database: DatabaseConfig) -> None:
    """Create or replace the table, using 64-bit integers and unbounded strings.

    Tasks write to a staging table. Once it is complete, a single transaction replaces the target's
    rows, so a failed load leaves them intact. If the schemas differ, the target is recreated just
    before that transaction. `results` is read more than once, so it should be materialized first.
    """
    spark = results.sparkSession
    staging = replace(database, table=f"{database.table}_load_{uuid.uuid4().hex[:12]}")
    try:
        _load_staging_table(results, staging)
        truncate = database.options.get("truncate", "false").lower() == "true"
        target_columns = _get_column_types(spark, database)
        if (
            target_columns is None
            or not truncate
            and target_columns != _get_column_types(spark, staging)
        ):
            results.limit(0).write.save(
                format="jdbc", mode="overwrite", **database.jdbc_options()
            )
        column_list = ", ".join(
            map(_get_dialect(spark, database).quoteIdentifier, results.columns)
        )
        insert_sql = f"INSERT INTO {database.table} ({column_list}) SELECT {column_list} FROM {staging.table}"
        _execute_transaction(
            spark, database, f"DELETE FROM {database.table}", insert_sql
        )
    finally:
        if _get_column_types(spark, staging) is not None:
            _execute_transaction(spark, staging, f"DROP TABLE {staging.table}")


def _load_staging_table(results: DataFrame, staging: DatabaseConfig) -> None:
    """Write `results` to the staging table, retrying on a row count mismatch.

    A task that is lost just after committing is rerun and inserts duplicate rows.
    """
    expected_count = results.count()
    for _ in range(_MAX_LOAD_ATTEMPTS):
        results.write.save(format="jdbc", mode="overwrite", **staging.jdbc_options())
        loaded_count, _, _ = _query_count_and_bounds(results.sparkSession, staging)
        if loaded_count == expected_count:
            return
    raise FeedError(
        f"{staging.table} holds {loaded_count} rows after a load of {expected_count}."
    )


def _get_dialect(spark: SparkSession, database: DatabaseConfig) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


@contextmanager
def _open_connection(
    spark: SparkSession, database: DatabaseConfig
) -> Iterator[tuple[JavaObject, bool]]:
    """Yield a connection from Spark's JDBC connection factory, and whether the table exists."""
    jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
    options = jdbc.JdbcOptionsInWrite(
        spark._jvm.PythonUtils.toScalaMap(database.jdbc_options())
    )
    connection = (
        _get_dialect(spark, database).createConnectionFactory(options).apply(-1)
    )
    try:
        yield connection, jdbc.JdbcUtils.tableExists(connection, options)
    finally:
        connection.close()


def _get_column_types(
    spark: SparkSession, database: DatabaseConfig
) -> list[tuple[str, str]] | None:
    """Return each column's name and native database type, or None if the table does not exist."""
    with _open_connection(spark, database) as (connection, table_exists):
        if not table_exists:
            return None
        query = _get_dialect(spark, database).getSchemaQuery(database.table)
        metadata = connection.createStatement().executeQuery(query).getMetaData()
        return [
            (
                metadata.getColumnName(i),
                f"{metadata.getColumnTypeName(i)}({metadata.getPrecision(i)})",
            )
            for i in range(1, metadata.getColumnCount() + 1)
        ]


def _execute_transaction(
    spark: SparkSession, database: DatabaseConfig, *statements: str
) -> None:
    """Execute `statements` in a single transaction."""
    with _open_connection(spark, database) as (connection, _):
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()


def read_results(spark: SparkSession, database: DatabaseConfig) -> DataFrame:
    """Read the table in parallel, partitioned by match id range."""
    _, min_id, max_id = _query_count_and_bounds(spark, database)
    partition_options = {
        "partitionColumn": "match_id",
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
    }
    return spark.read.load(
        format="jdbc", **database.jdbc_options(), **partition_options
    )
