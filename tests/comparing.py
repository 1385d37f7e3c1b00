"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.schemas import FEED_SCHEMAS


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, keeping duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides contain the same multiset of rows, within floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a feed folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FEED_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, casting timestamps to integers to avoid time zone effects."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
