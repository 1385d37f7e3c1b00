"""Read the JSON files in a filesystem folder as rows of `file_path`, `modified_at` and `body`.

Spark's file sources skip empty files and names that start with `_` or `.`, and a stream reads each
path only once, so here the tasks list and read the files directly. Folders in the top levels are
distributed across tasks, and the file listing is never collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, try_validate_utf8

from courtledger import filesystem
from courtledger.errors import FeedError
from courtledger.schemas import BIGINT, STRING, struct_of
from courtledger.sources.landing import filter_json_files

# Folders that have not been listed yet have a null modification time and size.
_FILE_ENTRY_SCHEMA = struct_of(file_path=STRING, modified_micros=BIGINT, size=BIGINT)
_LISTING_FANOUT_DEPTH = 2
_BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_READ = 2**16


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under `folder` recursively. `body` is null if it is not valid UTF-8."""
    root = _resolve_root(spark, folder)
    return _with_bodies(_list_json_files(spark.range(1, numPartitions=1), root), root)


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each JSON file when it arrives, and again when its modification time or size changes.

    Each micro-batch lists the folder once and reads only new or changed files.
    """
    root = _resolve_root(spark, folder)
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _with_bodies(_list_json_files(trigger_df, root).distinct(), root)


def _resolve_root(spark: SparkSession, folder: str) -> str:
    if not filesystem.exists(spark, folder):
        raise FeedError(f"There is no folder {folder}.")
    return filesystem.qualified(spark, folder)


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition by path with an explicit count, since entries are tiny but costly to process."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(num_partitions, "file_path")


def _list_json_files(trigger_df: DataFrame, root: str) -> DataFrame:
    """List the JSON files under `root` each time a row of `trigger_df` is processed."""
    entries = trigger_df.select(lit("").alias("file_path")).to(_FILE_ENTRY_SCHEMA)
    for _ in range(_LISTING_FANOUT_DEPTH):
        entries = _repartition_entries(
            entries.mapInArrow(
                partial(_expand_folders, root, False), _FILE_ENTRY_SCHEMA
            )
        )
    return filter_json_files(
        entries.mapInArrow(partial(_expand_folders, root, True), _FILE_ENTRY_SCHEMA)
    )


def _expand_folders(
    root: str, to_the_bottom: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = filesystem.resolve_arrow_path(root)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for folder in batch["file_path"].filter(batch["size"].is_null()).to_pylist():
            selector = FileSelector(
                f"{base_path}/{folder}", allow_not_found=True, recursive=to_the_bottom
            )
            entries = []
            for file_info in fs.get_file_info(selector):
                entry = {
                    "file_path": file_info.path[len(base_path) :].lstrip("/"),
                    "size": file_info.size,
                }
                if file_info.is_file:
                    entries.append(
                        {**entry, "modified_micros": file_info.mtime_ns // 1000}
                    )
                elif file_info.type == FileType.Directory and not to_the_bottom:
                    entries.append({**entry, "size": None})
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _with_bodies(files: DataFrame, root: str) -> DataFrame:
    schema = f"{_FILE_ENTRY_SCHEMA.toDDL()}, body binary"
    file_contents = _repartition_entries(files).mapInArrow(
        partial(_read_files, root), schema
    )
    return file_contents.select(
        "file_path",
        timestamp_micros("modified_micros").alias("modified_at"),
        try_validate_utf8(col("body").cast("string")).alias("body"),
    )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = filesystem.resolve_arrow_path(root)

    def read_bodies(paths: list[str]) -> pa.Array:
        """Read files directly into the Arrow array's buffer to avoid a second in-memory copy."""
        data, offsets, validity = bytearray(), [0], []
        for path in paths:
            try:
                with fs.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    while chunk := stream.read(_BYTES_PER_READ):
                        data += chunk
                validity.append(True)
            except FileNotFoundError:
                validity.append(False)
            offsets.append(len(data))
        buffers = [
            array.buffers()[1]
            for array in (pa.array(validity), pa.array(offsets, pa.int32()))
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(paths), [*buffers, pa.py_buffer(data)]
        )

    for batch in batches:
        start = pending_bytes = 0
        for end, size in enumerate(batch["size"].to_pylist(), start=1):
            pending_bytes += size
            if pending_bytes >= _BYTES_PER_BATCH or end == len(batch):
                files = batch.slice(start, end - start)
                yield files.append_column(
                    "body", read_bodies(files["file_path"].to_pylist())
                )
                start, pending_bytes = end, 0
