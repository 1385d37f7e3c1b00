"""File system utilities for local, HDFS and object store paths."""

import uuid

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, with its scheme and without a trailing slash."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified `path`.

    Use this instead of `resolve_hadoop_path` in Python tasks, which cannot access the Hadoop API.
    """
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), remainder
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    fs, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two directories are the same or one contains the other."""
    parent, child = sorted(f"{qualified(spark, path)}/" for path in (first, second))
    return child.startswith(parent)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text. Return an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}.")
