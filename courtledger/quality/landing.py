"""Check landing files for silent data loss and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    flatten,
    inline,
    map_entries,
    schema_of_variant,
    struct,
    transform,
)

from courtledger.functions.json_values import (
    ANY_OBJECT,
    ANY_VALUE,
    variant_to_map,
    json_type,
)
from courtledger.functions.rules import first_matching_rule
from courtledger.sinks.parquet import write_table
from courtledger.sources import landing
from courtledger.sources.documents import flatten_document, with_settled


def faulty_files(files: DataFrame) -> DataFrame:
    """Return the record files that would silently lose data, with their `reason` and `body`.

    This covers invalid files, files with no elements, and files with non-object elements (counted
    in `strays`), such as a page that is nested too deeply.
    """
    record_count = array_size(array_compact("elements")).cast("bigint")
    data_loss_rules = {
        "stray_elements": col("strays") > 0,
        "no_records": col("records") == 0,
    }
    return (
        landing.parse_files(landing.filter_record_files(files))
        .transform(with_settled, elements=flatten_document(ANY_OBJECT))
        .withColumn("records", record_count)
        .withColumn("strays", array_size("elements") - col("records"))
        .withColumn("reason", coalesce("reason", first_matching_rule(data_loss_rules)))
        .filter(col("reason").isNotNull())
        .select("file_path", "modified_at", "reason", "records", "strays", "body")
    )


def quarantine_files(
    files: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write bad files to `quarantine_path`. If `strict`, raise `FeedError` for invalid files."""
    quarantined_files = write_table(faulty_files(files), quarantine_path)
    if strict:
        landing.require_valid(quarantined_files)
    return quarantined_files


def _describe_field(path: Column, value: Column) -> Column:
    return struct(path.alias("field_path"), json_type(value).alias("json_type"))


def _describe_field_and_children(entry: Column) -> Column:
    name, value = entry["key"], entry["value"]
    children = transform(
        map_entries(variant_to_map(value)),
        lambda child: _describe_field(
            concat_ws(".", name, child["key"]), child["value"]
        ),
    )
    return concat(array(_describe_field(name, value)), coalesce(children, array()))


def profile_fields(files: DataFrame) -> DataFrame:
    """Count records and files per field path and JSON type, up to two levels deep.

    A file's records have few distinct schemas, so only one sample record per schema is inspected.
    """
    schema_samples = (
        landing.filter_record_entries(landing.parse_landing_entries(files, ANY_VALUE))
        .groupBy("kind", "file_path", schema_of_variant("record"))
        .agg(count("*").alias("records"), any_value("record").alias("record"))
    )
    fields = flatten(
        transform(
            map_entries(variant_to_map(col("record"))), _describe_field_and_children
        )
    )
    # Deduplicate so that a literal "team.id" key and an `id` nested in `team` count once per record.
    return (
        schema_samples.select(
            "kind", "file_path", "records", inline(array_distinct(fields))
        )
        .groupBy("kind", "field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("file_path").alias("files"),
        )
    )
