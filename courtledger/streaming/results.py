"""Streaming updates to the match results. Each micro-batch recomputes only the affected games."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_replace, struct

from courtledger.jobs.upkeep import ResultStore, build_increment
from courtledger.operators.groups import join_back, semi_join
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sources import landing
from courtledger.sources.deliveries import split_records
from courtledger.streaming.live import StreamingTable, foreach_batch_writer, start
from courtledger.workspace import spool


def merge_table_streams(
    games: DataFrame,
    stats: DataFrame,
    targets: DataFrame,
    store: ResultStore,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Merge the game and stat delivery streams into `store`. Either stream may lag the other."""
    writer = foreach_batch_writer(
        build_increment(games, stats),
        lambda batch_df, _: store.merge(batch_df, targets),
    )
    return StreamingTable(
        start(store.spark, writer, store.folder, trigger_interval), store.read
    )


def merge_file_stream(
    files: DataFrame,
    targets: DataFrame,
    store: ResultStore,
    trigger_interval: str | None = None,
    refetch_folders: Sequence[str] = (),
) -> StreamingTable:
    """Merge a stream of landing files into `store`, routing invalid ones to its `quarantine` folder.

    The latest valid write to a path fully replaces earlier writes, so records missing from it are
    retracted. A file under any of the `refetch_folders` counts as a write to the same path with
    those folders removed.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = spool(batch_df)
        quarantine_path = f"{store.folder}/quarantine/batch={batch_id}"
        landing.get_invalid_files(entries).write.parquet(
            quarantine_path, mode="overwrite"
        )

        valid_writes = (
            entries.filter(isnull("reason")).select("source", "write").distinct()
        )
        records = split_records(
            landing.filter_record_entries(entries), "source", "write"
        )
        increment = build_increment(*records, "source", "write")
        accepted, superseded = _resolve_latest_writes(store, valid_writes, increment)
        store.merge(accepted, targets, withdrawn=superseded)

    entries = landing.parse_typed_entries(files).withColumns(
        {
            "source": _strip_folders_from_path(refetch_folders),
            "write": struct("modified_at", "file_path"),
        }
    )
    writer = foreach_batch_writer(entries, merge_batch)
    return StreamingTable(
        start(store.spark, writer, store.folder, trigger_interval), store.read
    )


def _strip_folders_from_path(folders: Sequence[str]) -> Column:
    if not folders:
        return col("file_path")
    return regexp_replace(
        "file_path", f"(?<![^/])({'|'.join(map(re.escape, folders))})/", ""
    )


def _resolve_latest_writes(
    store: ResultStore, writes: DataFrame, increment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return deliveries from the `writes` that are latest for their path, and the keys they supersede.

    `store/files` tracks each path's latest write and every game the path has ever contained. A write
    equal to the stored one is accepted again, so a partially applied batch can be replayed.
    """
    file_games = increment.select("source", "write", "game_id")
    files_table = KeyedTable(
        store.spark, f"{store.folder}/files", file_games.schema, ["source"]
    )
    affected_paths = files_table.touch(writes.select("source"))
    existing = spool(files_table.lookup(affected_paths))
    all_writes = writes.union(existing.drop("game_id"))
    latest_writes = spool(
        semi_join(
            all_writes.groupBy("source").agg(F.max("write").alias("write")), writes
        )
    )

    accepted = semi_join(increment, latest_writes)
    superseded = semi_join(existing, latest_writes.select("source")).drop("write")
    games = superseded.union(accepted.select("source", "game_id")).distinct()
    updated_paths = files_table.touch(latest_writes.select("source"))
    files_table.replace(
        updated_paths, join_back(latest_writes, games, ["source"], "left")
    )
    return accepted.drop("write"), superseded
