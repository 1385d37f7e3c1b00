"""Parse file and response bodies as JSON documents.

`with_document` parses each body once, into one variant per page or record, so Spark's variant size
limit applies to each of these separately. The other functions build expressions over its result
that cast only the requested part, directly to the type the caller needs.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    ltrim,
    raise_error,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from courtledger.schemas import BOOLEAN
from courtledger.session import DUPLICATE_KEYS_SETTING

# Element type used for counting: objects and arrays cannot be cast to it, so are not traversed.
PLACEHOLDER_TYPE = BOOLEAN

# Spark's parser ignores trailing content after the first value. An end sentinel detects it.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSER_LIMIT_MESSAGE = (
    " is valid JSON that Spark cannot parse: one page or record exceeds 128 MiB, one string exceeds"
    f" 20 million characters, or an object repeats a key while {DUPLICATE_KEYS_SETTING} is off."
)


def with_settled(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated exactly once for each row.

    Spark inlines ordinary expressions into downstream filters and explode loops. Generator output
    is never inlined, so it acts as an optimization barrier.
    """
    fields = [value.alias(name) for name, value in values.items()]
    return rows.select("*", inline(array(struct(*fields))))


def with_document(rows: DataFrame) -> DataFrame:
    """Parse the `body` of each row. Valid JSON that exceeds Spark's parser limits fails the job."""
    is_array = ltrim("body", lit(" \t\r\n")).startswith("[")
    array_json = when(is_array, col("body")).otherwise(
        concat(lit("["), "body", lit(",0]"))
    )
    wrapped_json = concat(lit("["), array_json, lit(f',["{_END_SENTINEL}"]]'))
    parts = from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    limit_error = raise_error(
        concat(col(rows.columns[0]).cast("string"), lit(_PARSER_LIMIT_MESSAGE))
    )
    parts = coalesce(parts, when(_is_well_formed(wrapped_json), limit_error))

    values = get("parts", 0)
    sentinel = get(get("parts", 1), 0)
    single_value = when(size(values) == 2, F.slice(values, 1, 1))
    document_parts = when(col("is_array"), values).otherwise(single_value)
    parsed = with_settled(rows, is_array=is_array, parts=parts)
    return parsed.withColumn(
        "parts", when(sentinel.try_cast("string") == _END_SENTINEL, document_parts)
    )


def _is_well_formed(wrapped_json: Column) -> Column:
    """Check JSON syntax by parsing to the end of the text without materializing its values."""
    probe_json = concat(
        lit('{"skipped":'), wrapped_json, lit(f',"end":"{_END_SENTINEL}"}}')
    )
    parsed = from_json(
        probe_json, "end string, _corrupt_record string", _STRICT_JSON_OPTIONS
    )
    return parsed == struct(lit(_END_SENTINEL), lit(None).cast("string"))


def is_valid_json() -> Column:
    """Return whether the body is exactly one JSON value. The result is never null."""
    return isnotnull("parts")


def get_value_at_path(path: str, data_type: DataType) -> Column:
    """Extract an object's value at `path` (e.g. `$.meta`); null if missing or the cast fails."""
    document = when(~col("is_array"), get("parts", 0))
    return try_variant_get(document, path, data_type.simpleString())


def flatten_document(element_type: DataType) -> Column:
    """Flatten the document's top-level array by one level.

    More deeply nested arrays are not flattened. A non-array document is treated as one element.
    """

    def to_array(part: Column) -> Column:
        return coalesce(
            part.try_cast(ArrayType(element_type)), array(part.try_cast(element_type))
        )

    return flatten(transform("parts", to_array))
