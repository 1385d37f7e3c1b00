"""Landing sink: writes each team's records as JSON files in the format the folder jobs read.

A team's games are stored as one array in `games/<team id>_games.json`, and likewise its stat lines.
Large teams are split into parts (`<team id>.1_games.json`, ...) for parallel reads and writes.
Each task moves its own completed files into place, so partial files are never visible and task
retries are idempotent. Spark sorts the records, so Python never holds a whole file in memory.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    json_array_length,
    length,
    lit,
    md5,
    pmod,
    regexp_extract,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from courtledger import filesystem
from courtledger.operators.groups import join_back, semi_join
from courtledger.schemas import BIGINT, BOOLEAN, ORDER_FIELD, STRING, struct_of
from courtledger.session import create_small_dataframe

# Key columns that identify one set of landing files.
LANDING_KEYS = ["endpoint", "team_id"]

_RECORDS_PER_FILE = 100_000
_BUFFER_BYTES = 2**16
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Flags a nested object that was null in the source table and is serialized only to carry its id.
_ID_ONLY = "id_only"


def to_api_json(schema: StructType) -> Column:
    """Serialize a typed row to the API's JSON format, with ids nested inside their objects."""

    def with_id(name: str) -> Column:
        fields = [
            col(name)[field].alias(field)
            for field in schema[name].dataType.fieldNames()
        ]
        id_only = when(isnull(name), True).alias(_ID_ONLY)
        return struct(col(f"{name}_id").alias("id"), *fields, id_only).alias(name)

    flat_fields, nested_fields = _split_flat_and_nested_fields(schema)
    fields = [field.name for field in flat_fields] + [
        with_id(field.name) for field in nested_fields
    ]
    return to_json(struct(*fields), _JSON_OPTIONS)


def add_order_field(record: Column, fetch_order: Column, position: Column) -> Column:
    """Append a field to the JSON string `record` that is used to order its versions.

    The rest of the text is preserved. Values that are not JSON objects are returned unchanged.
    """
    order_json = to_json(struct(fetch_order.alias("fetch"), position.alias("place")))
    separator = when(record.contains(":"), ",").otherwise("")
    prefix = substring(record, 1, length(record) - 1)
    record_with_order = concat(
        prefix, separator, lit(f'"{ORDER_FIELD}":'), order_json, lit("}")
    )
    return when(record.startswith("{"), record_with_order).otherwise(record)


def write_landing(
    records: DataFrame,
    keys_df: DataFrame,
    folder: str,
    records_per_file: int = _RECORDS_PER_FILE,
) -> None:
    """Overwrite the landing files for each key in `keys_df`, leaving other files untouched.

    `keys_df` has the `LANDING_KEYS` columns; `records` has these plus the JSON string `record`.
    Keys without records, and part files that are no longer needed, are written as empty arrays.
    """
    rows = records.unionByName(keys_df, allowMissingColumns=True)
    num_parts = ceil(F.count("*") / records_per_file).alias("parts")
    multipart_keys = records.groupBy(LANDING_KEYS).agg(num_parts).filter("parts > 1")
    part = when(isnotnull("record"), array(pmod(xxhash64("record"), "parts")))
    all_parts = sequence(lit(0).cast(BIGINT), col("parts") - 1)
    # Wrap an array-valued record in its own page so that readers do not mistake it for a page.
    record = expr("if(startswith(record, '['), concat('[', record, ']'), record)").cast(
        "binary"
    )
    rows_with_part = (
        join_back(rows, multipart_keys, LANDING_KEYS, "left")
        .fillna({"parts": 1})
        .withColumns(
            {
                "kind": _endpoint_path_segment(),
                "part": coalesce(part, all_parts),
                "record": record,
            }
        )
        .select("kind", "team_id", explode("part").alias("part"), "parts", "record")
    )
    file_keys = ["kind", "team_id", "part"]
    fs, hadoop_path = filesystem.resolve_hadoop_path(keys_df.sparkSession, folder)
    fs.mkdirs(hadoop_path)
    write_partition = partial(
        _write_files, filesystem.qualified(keys_df.sparkSession, folder)
    )
    sorted_rows = rows_with_part.repartition(*file_keys).sortWithinPartitions(
        *file_keys, "record"
    )
    sorted_rows.mapInArrow(write_partition, "files int").write.save(
        format="noop", mode="append"
    )


def read_landing(
    teams: DataFrame, folder: str, kind: str, schema: StructType
) -> DataFrame:
    """Read the `to_api_json` records of `kind` for `teams` as rows of `schema` plus `team_id`."""
    flat_fields, nested_fields = _split_flat_and_nested_fields(schema)
    id_fields = [StructField("id", BIGINT), StructField(_ID_ONLY, BOOLEAN)]
    nested_with_ids = [
        StructField(field.name, StructType([*field.dataType, *id_fields]))
        for field in nested_fields
    ]
    records = _scan(
        teams.sparkSession,
        f"{folder}/{kind}",
        "json",
        StructType([*flat_fields, *nested_with_ids]),
    )
    columns = {}
    for name in (field.name for field in nested_fields):
        columns[f"{name}_id"] = col(name)["id"]
        is_populated = isnull(col(name)[_ID_ONLY])
        columns[name] = when(is_populated, col(name).dropFields("id", _ID_ONLY))
    team_records = semi_join(records, teams.select("team_id")).withColumns(columns)
    return team_records.select(*dict.fromkeys([*schema.fieldNames(), "team_id"]))


def count_landed_records(keys_df: DataFrame, folder: str) -> DataFrame:
    """Count the records in each key's landing files, returning the count as `landed`."""
    files = _scan(keys_df.sparkSession, folder, "text", struct_of(value=STRING))
    record_count = F.sum(json_array_length("value")).alias("landed")
    counts = files.groupBy("kind", "team_id").agg(record_count)
    keys_with_counts = keys_df.withColumn("kind", _endpoint_path_segment()).join(
        counts, ["kind", "team_id"], "left"
    )
    return keys_with_counts.select(*LANDING_KEYS, zeroifnull("landed").alias("landed"))


def _split_flat_and_nested_fields(
    schema: StructType,
) -> tuple[list[StructField], list[StructField]]:
    nested_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    nested_names = {
        name for field in nested_fields for name in (field.name, f"{field.name}_id")
    }
    return [field for field in schema if field.name not in nested_names], nested_fields


def _endpoint_path_segment() -> Column:
    """Return a path-safe endpoint: unchanged if a short lowercase word, otherwise its MD5 hash."""
    endpoint = col("endpoint")
    return when(endpoint.rlike(r"\A[a-z]{1,30}\z"), endpoint).otherwise(md5(endpoint))


def _scan(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read whole JSON files under `folder`, parsing `kind` and `team_id` from the file names."""
    if not filesystem.exists(spark, folder):
        file_name_schema = struct_of(kind=STRING, team_id=BIGINT)
        return create_small_dataframe(
            spark, [], StructType([*schema, *file_name_schema])
        )
    read_options = {"multiLine": True, "wholetext": True, "recursiveFileLookup": True}
    files = spark.read.load(
        folder,
        file_format,
        schema,
        pathGlobFilter="*.json",
        **read_options,
        **_JSON_OPTIONS,
    )
    team_id, kind = (
        regexp_extract("_metadata.file_name", r"^(-?\d+)(?:\.\d+)?_(\w+)\.json$", group)
        for group in (1, 2)
    )
    return files.withColumns({"kind": kind, "team_id": team_id.try_cast(BIGINT)})


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = filesystem.resolve_arrow_path(root)

    def build_path(kind: str, team_id: int, part: int) -> str:
        return f"{base_path}/{kind}/{team_id}{f'.{part}' if part else ''}_{kind}.json"

    def overwrite_file(path: str, records: Iterable[bytes | None]) -> None:
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
            stream.write(b"[")
            for index, record in enumerate(filter(None, records)):
                stream.write(b",\n" + record if index else record)
            stream.write(b"]\n")
        fs.move(temp_path, path)

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (*key, part, num_parts), file_rows in groupby(rows, lambda row: row[:-1]):
        overwrite_file(build_path(*key, part), (row[-1] for row in file_rows))
        for stale_part in count(num_parts) if part == 0 else ():
            if not fs.get_file_info(build_path(*key, stale_part)).is_file:
                break
            overwrite_file(build_path(*key, stale_part), ())
    yield from ()
