"""Append-only streams that write each landed record and each stat line version exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    parse_json,
    posexplode_outer,
    try_variant_get,
    when,
)

from courtledger.functions.json_values import cast_variant
from courtledger.schemas import BIGINT, METRICS
from courtledger.sinks.parquet import (
    OUTCOME_COLUMN,
    get_clean_rows,
    classify_outcome,
    read_table,
)
from courtledger.sources.deliveries import GAMES
from courtledger.sources.landing import (
    body_if_invalid,
    filter_record_files,
    split_files,
)
from courtledger.streaming.live import StreamingTable, foreach_batch_writer, start

_STAT_VERSION_COLUMNS = ["stat_id", "game_id", "team_id", "player_id", *METRICS]


def ingest_files(
    files: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Append the records of newly landed files, with their ids and raw JSON text.

    Records go to `folder/rows/outcome=clean` and invalid files to `folder/rows/outcome=quarantine`.
    The file sink commits both atomically and exactly once.
    """
    record = parse_json("record")
    is_invalid = col("reason").isNotNull()
    record_id, nested_game_id = (
        cast_variant(try_variant_get(record, path, "variant"), BIGINT)
        for path in ("$.id", "$.game.id")
    )
    game_id = when(col("kind") == GAMES, record_id).otherwise(nested_game_id)
    records = F.filter("elements", lambda element: element.startswith("{"))
    file_columns = ["file_path", "modified_at", "kind", "reason"]
    rows = (
        split_files(filter_record_files(files))
        .select(*file_columns, body_if_invalid(), "elements")
        .select(
            *file_columns, "body", posexplode_outer(records).alias("index", "record")
        )
        .filter(isnotnull("index") | is_invalid)
        .select(
            "file_path",
            "modified_at",
            (col("index").cast(BIGINT) + 1).alias("record_number"),
            "kind",
            record_id.alias("record_id"),
            game_id.alias("game_id"),
            "record",
            "reason",
            "body",
            classify_outcome(is_invalid),
        )
    )
    spark, path = files.sparkSession, f"{folder}/rows"
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(OUTCOME_COLUMN)
    )
    return StreamingTable(
        start(spark, writer, folder, trigger_interval),
        lambda: get_clean_rows(read_table(spark, path, rows.schema)).drop(
            "reason", "body"
        ),
    )


def deduplicate_stat_versions(
    stats: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Append each stat line version on first arrival, dropping duplicates and unchanged refetches.

    The state tracks the micro-batch in which each version was first seen. Unlike `dropDuplicates`,
    an aggregation combines duplicates before the shuffle, so a hot key cannot overload one task.
    """
    new_versions = (
        stats.withColumn("batch_time", current_timestamp())
        .groupBy(*_STAT_VERSION_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*_STAT_VERSION_COLUMNS)
    )
    spark, path = stats.sparkSession, f"{folder}/rows"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retried batch overwrites its own partition, which keeps the write idempotent.
        batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")

    writer = foreach_batch_writer(new_versions, write_batch).outputMode("update")
    return StreamingTable(
        start(spark, writer, folder, trigger_interval),
        lambda: read_table(spark, path, new_versions.schema),
    )
