"""Jobs that read paged JSON files from the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    rtrim,
    struct,
    to_json,
)

from courtledger import filesystem
from courtledger.errors import FeedError
from courtledger.jobs.publishing import Outputs, publish
from courtledger.operators.groups import colocate_by_keys
from courtledger.plans.results import build_match_results
from courtledger.sinks.parquet import write_table
from courtledger.sources import landing
from courtledger.sources.deliveries import GAME_TEAM_KEYS, split_records
from courtledger.sources.folder import read_folder
from courtledger.workspace import spool

_log = logging.getLogger(__name__)

_NO_FILES_MESSAGE = (
    "The landing holds no file whose name ends in _games.json or _stats.json."
)


def _quarantine_invalid_files(
    parsed_df: DataFrame, quarantine_dir: str, strict: bool
) -> None:
    quarantined_df = write_table(landing.get_invalid_files(parsed_df), quarantine_dir)
    if strict:
        landing.require_valid(quarantined_df)


def flatten_files(files: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Flatten each JSON file by one level and return per-file element counts.

    Writes one JSON line per raw `element` to `output_dir/elements`, with its `file_path` and
    1-based `position`. Invalid files go to `output_dir/quarantine`. In `strict` mode, they fail the
    job before any elements are written.
    """
    parsed_df = spool(
        landing.split_files(landing.filter_json_files(files)).select(
            "file_path",
            "modified_at",
            "reason",
            landing.body_if_invalid(),
            col("length").alias("elements_before"),
            array_size("elements").cast("bigint").alias("elements_after"),
            "elements",
        )
    )
    _quarantine_invalid_files(parsed_df, f"{output_dir}/quarantine", strict)
    elements = parsed_df.select(
        "file_path", posexplode("elements").alias("position", "element")
    )
    metadata_json = to_json(
        struct("file_path", (col("position") + 1).alias("position"))
    )
    line = concat(
        rtrim(metadata_json, lit("}")), lit(',"element":'), "element", lit("}")
    )
    elements.select(line).write.mode("overwrite").text(f"{output_dir}/elements")
    is_valid = isnull("reason").alias("is_valid")
    return parsed_df.select("file_path", is_valid, "elements_before", "elements_after")


def flatten_folder(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Run `flatten_files` on a directory.

    The input and output directories must not overlap, so that a rerun never reads its own output.
    """
    if filesystem.overlap(spark, input_dir, output_dir):
        raise ValueError(
            f"The output {output_dir} must be apart from the input {input_dir}."
        )
    return flatten_files(read_folder(spark, input_dir), output_dir, strict)


def publish_results_from_files(
    files: DataFrame,
    targets: DataFrame,
    outputs: Outputs,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Publish match results from the landed files, parsing each file once.

    Invalid files go to `quarantine_dir`, and a warning is logged if there are no game or stat
    files. In `strict` mode, either condition fails the job before anything is published.
    """
    entries = spool(landing.parse_typed_entries(files))
    if entries.isEmpty():
        if strict:
            raise FeedError(_NO_FILES_MESSAGE)
        _log.warning("%s The published results will be empty.", _NO_FILES_MESSAGE)
    _quarantine_invalid_files(entries, quarantine_dir, strict)
    games, stats = split_records(landing.filter_record_entries(entries))
    return publish(
        build_match_results(games, colocate_by_keys(stats, GAME_TEAM_KEYS), targets),
        outputs,
    )
