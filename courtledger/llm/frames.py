"""DataFrame transformations and column expressions shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from courtledger.session import default_settings
from courtledger.workspace import bucketed_spool, short_lived_spools, spool

# Composite key that identifies a document even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_keyed_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each document's `ROW_KEY` and `text`, plus any `extra_columns`."""
    text = text_or_empty()
    return docs_df.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text"), *extra_columns
    )


def join_documents(
    docs_df: DataFrame, results_df: DataFrame, how: str, *extra_conditions: Column
) -> DataFrame:
    """Join on the `ROW_KEY` of `results_df`, aliasing the two sides as `document` and `found`."""
    key_conditions = [
        col("document.doc_id").eqNullSafe(col("found.doc_id")),
        xxhash64(text_or_empty("document.text")) == col("found.text_hash"),
    ]
    return docs_df.alias("document").join(
        results_df.alias("found"), [*key_conditions, *extra_conditions], how
    )


def exclude_documents(
    docs_df: DataFrame, excluded_df: DataFrame, *extra_conditions: Column
) -> DataFrame:
    """Anti-join against `excluded_df`, which scales with the corpus and so is never broadcast."""
    return join_documents(
        docs_df, excluded_df.hint("merge"), "left_anti", *extra_conditions
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table in shared storage and clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spool(rows)


def stored_by(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `stored`, but bucket by `key` so that repeated grouping on it needs no shuffle."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return bucketed_spool(rows, key, buckets)


@contextmanager
def scratch_tables() -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized inside the `with` block on exit.

    Yields a function `run_outside`. Tables created by `run_outside(stored, rows)` are retained.
    """
    outer_context = copy_context()
    with short_lived_spools():
        yield outer_context.run


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of on every lambda call."""
    return transform(array(value), lambda computed: func(computed))[0]


def merge_adjacent_spans(starts: Column, ends: Column) -> Column:
    """Return disjoint half-open spans as sorted `(start, end)` structs, merging adjacent ones."""
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint UTF-8 byte `spans` in `text` with `replacement`."""

    def split_around_spans(data: Column, byte_spans: Column) -> Column:
        return zip_with(
            array_prepend(byte_spans["end"], 0),
            array_append(byte_spans["start"], length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    segments = bind_once(
        text.cast("binary"),
        lambda data: bind_once(
            spans, lambda byte_spans: split_around_spans(data, byte_spans)
        ),
    )
    return array_join(segments, replacement)
