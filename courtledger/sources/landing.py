"""Parse the landing folder: one JSON file per team and kind, holding an array of pages of records.

Files are rows of `file_path`, `modified_at` and `body`, read from the filesystem or from a table
with that schema. Pages are flattened during the scan; no intermediate file is written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    posexplode_outer,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from courtledger.errors import require_no_violations
from courtledger.functions.json_values import ANY_VALUE, declared_field, is_object
from courtledger.functions.rules import first_matching_rule
from courtledger.schemas import LANDING_ORDER_SCHEMA, ORDER_FIELD
from courtledger.sources.deliveries import (
    COMBINED_RECORD_SCHEMA,
    GAMES,
    STATS,
    game_from_json,
    stat_from_json,
    cast_records,
)
from courtledger.sources.documents import (
    flatten_document,
    is_valid_json,
    with_document,
    with_settled,
)
from courtledger.sources.json_text import extract_flattened_elements

# File name prefix of the flattened copies that legacy tools left next to the originals.
_LEFTOVER_PREFIX = "transformed_"


def filter_json_files(files: DataFrame) -> DataFrame:
    """Filter to JSON files, excluding backups, logs and legacy flattened copies."""
    file_name = substring_index("file_path", "/", -1)
    return files.filter(
        col("file_path").endswith(".json") & ~file_name.startswith(_LEFTOVER_PREFIX)
    )


def filter_record_files(files: DataFrame) -> DataFrame:
    """Filter to JSON record files and add their `kind`: 'games' or 'stats'."""
    suffix_rules = {
        kind: col("file_path").endswith(f"_{kind}.json") for kind in (GAMES, STATS)
    }
    return (
        filter_json_files(files)
        .withColumn("kind", first_matching_rule(suffix_rules))
        .dropna(subset=["kind"])
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file as a JSON document and set an error `reason` for invalid files.

    The reason is 'unreadable' or 'malformed'. No records are recovered from a truncated file.
    """
    return _with_error_reason(with_document(files), is_valid_json())


def split_files(files: DataFrame) -> DataFrame:
    """Like `parse_files`, but return each document's `length` and its `elements` as raw JSON."""
    parsed = with_settled(files, split=extract_flattened_elements("body")).select(
        *files.columns, "split.*"
    )
    return _with_error_reason(parsed, isnotnull("length"))


def _with_error_reason(files: DataFrame, is_valid: Column) -> DataFrame:
    error_rules = {"unreadable": col("body").isNull(), "malformed": ~is_valid}
    return files.withColumn("reason", first_matching_rule(error_rules))


def body_if_invalid() -> Column:
    """Return `body` for invalid files so that it can be quarantined, and null otherwise."""
    return when(col("reason").isNotNull(), col("body")).alias("body")


def parse_landing_entries(
    files: DataFrame, record_type: DataType = COMBINED_RECORD_SCHEMA
) -> DataFrame:
    """Parse record files in a single pass into one row per record, or per file with no records.

    Record rows have `record_number` (the 1-based position in the file) and the JSON `record`.
    Invalid files have `reason` and `body` instead.
    """
    file_columns = ["file_path", "modified_at", "kind", "reason"]
    records = F.filter(
        flatten_document(record_type),
        is_object if record_type == ANY_VALUE else isnotnull,
    )
    return (
        parse_files(filter_record_files(files))
        .select(*file_columns, body_if_invalid(), records.alias("records"))
        .select(
            *file_columns, "body", posexplode_outer("records").alias("index", "record")
        )
        .withColumn("record_number", col("index").cast("bigint") + 1)
        .drop("index")
    )


def parse_typed_entries(files: DataFrame) -> DataFrame:
    """Parse landing entries into typed `game` and `stat` structs with a `version`.

    Records written by these jobs carry an explicit order field. All other records sort before
    them and are ordered by file modification time, then path, then position in the file.
    """
    order_fields = [
        declared_field(
            col("record"), LANDING_ORDER_SCHEMA, f"{ORDER_FIELD}.{name}"
        ).alias(name)
        for name in LANDING_ORDER_SCHEMA[ORDER_FIELD].dataType.fieldNames()
    ]
    version = struct(*order_fields, "modified_at", "file_path", "record_number")
    return cast_records(parse_landing_entries(files).withColumn("version", version))


def filter_record_entries(entries: DataFrame) -> DataFrame:
    """Filter landing entries to those that contain a record."""
    return entries.filter(col("record_number").isNotNull()).drop("reason", "body")


def get_invalid_files(parsed: DataFrame) -> DataFrame:
    """Select the invalid files from parsed files or landing entries, in the quarantine schema."""
    return parsed.filter(col("reason").isin("unreadable", "malformed")).select(
        "file_path", "modified_at", "reason", "body"
    )


def require_valid(parsed: DataFrame) -> None:
    """Raise `FeedError`, naming the files, if any is unreadable or malformed."""
    require_no_violations(
        get_invalid_files(parsed).select("file_path", "reason"), "Invalid landing files"
    )


def _extract_flat_records(files: DataFrame, kind: str, fields: Column) -> DataFrame:
    records = filter_record_entries(parse_landing_entries(files)).filter(
        col("kind") == kind
    )
    return records.select("file_path", fields.alias("fields")).select(
        "file_path", "fields.*"
    )


def extract_game_records(files: DataFrame) -> DataFrame:
    """Return one typed row per record in the game files, including duplicates."""
    return _extract_flat_records(files, GAMES, game_from_json(col("record")))


def extract_stat_records(files: DataFrame) -> DataFrame:
    """Return one typed row per record in the stat files, including duplicates."""
    stats = _extract_flat_records(files, STATS, stat_from_json(col("record")))
    return stats.drop("player_id").withColumnRenamed("game_id", "match_id")
