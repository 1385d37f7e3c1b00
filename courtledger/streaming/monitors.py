"""Streaming monitors for game scores, API response metrics and box score lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from courtledger.functions.arithmetic import seconds_between, truncate_to_utc_hour
from courtledger.schemas import (
    BIGINT,
    FINAL_STATUS,
    SIDES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sources.responses import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    parse_envelopes,
)
from courtledger.streaming.live import StreamingTable, foreach_batch_writer, start
from courtledger.streaming.tally import IdempotentCountTable
from courtledger.workspace import spool

_HOUR_ENDPOINT_SCHEMA = struct_of(hour_start=TIMESTAMP, endpoint=STRING)
_LAG_SCHEMA = struct_of(
    game_id=BIGINT,
    team_id=BIGINT,
    final_at=TIMESTAMP,
    first_line_at=TIMESTAMP,
    last_line_at=TIMESTAMP,
    lag_seconds=BIGINT,
)


def start_scores_stream(
    games: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts each game's latest state and when it was first seen as final."""
    state = struct(
        "status",
        *[f"{side}_team_id" for side in SIDES],
        *[f"{side}_team_score" for side in SIDES],
        col("fetched_at").alias("as_of"),
    )
    scoreboard = (
        games.groupBy("game_id")
        .agg(
            max_by(state, "version").alias("state"),
            F.min(when(col("status") == FINAL_STATUS, col("fetched_at"))).alias(
                "first_final_at"
            ),
        )
        .select("game_id", "state.*", "first_final_at")
    )
    table = KeyedTable(games.sparkSession, folder, scoreboard.schema, ["game_id"])
    writer = foreach_batch_writer(
        scoreboard, lambda batch_df, _: table.upsert(batch_df)
    ).outputMode("update")
    return StreamingTable(start(table.spark, writer, folder, every), table.read)


def start_response_metrics_stream(
    responses: DataFrame, requests: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Count responses, throttling, failures, unusable bodies and records per UTC hour and endpoint."""
    status = col("http_status")
    metric_exprs = {
        "responses": count("*"),
        "throttled": count_if(status == HTTP_TOO_MANY_REQUESTS),
        "failed": count_if(
            status.isNull() | ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)
        ),
        "unusable": count_if((status == HTTP_OK) & isnull("records")),
        "records": F.sum(coalesce("records", lit(0))),
    }
    spark = responses.sparkSession
    metrics_table = IdempotentCountTable(
        spark, folder, _HOUR_ENDPOINT_SCHEMA, list(metric_exprs)
    )

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that a request with many responses does not skew the join.
        by_request = batch_df.groupBy(
            truncate_to_utc_hour(col("fetched_at")).alias("hour_start"), "request_id"
        )
        request_metrics = by_request.agg(
            *[expr.alias(name) for name, expr in metric_exprs.items()]
        )
        with_endpoint = request_metrics.join(
            requests.select("request_id", "endpoint"), "request_id"
        )
        metrics_table.add(with_endpoint.drop("request_id"), batch_id)

    parsed = parse_envelopes(responses).select(
        "request_id", "fetched_at", "http_status", "records"
    )
    return StreamingTable(
        start(spark, foreach_batch_writer(parsed, add_batch), folder, every),
        metrics_table.read,
    )


def _aggregate_fetch_times(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("game_id", "team_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _compute_lags(fetch_times: DataFrame) -> DataFrame:
    final_times = fetch_times.filter(isnull("team_id")).select(
        "game_id", col("first_at").alias("final_at")
    )
    return (
        fetch_times.filter(isnotnull("team_id"))
        .withColumnsRenamed({"first_at": "first_line_at", "last_at": "last_line_at"})
        .join(final_times, "game_id")
        .withColumn(
            "lag_seconds", seconds_between(col("final_at"), col("first_line_at"))
        )
    )


def start_box_score_lag_stream(
    games: DataFrame, stats: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Track the lag from a game's first final score to each team's stat lines, in any arrival order.

    `folder/times` stores the first and last fetch time per game and team, with final scores under
    a null `team_id`. Duplicates affect neither timestamp, so replaying a batch is idempotent.
    """
    time_columns = [col("fetched_at").alias(name) for name in ("first_at", "last_at")]
    fetches = stats.select("game_id", "team_id", *time_columns).unionByName(
        games.filter(col("status") == FINAL_STATUS).select("game_id", *time_columns),
        allowMissingColumns=True,
    )
    spark = fetches.sparkSession
    times_table = KeyedTable(spark, f"{folder}/times", fetches.schema, ["game_id"])
    lags_table = KeyedTable(spark, f"{folder}/lags", _LAG_SCHEMA, ["game_id"])

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys = times_table.touch(batch_df.select("game_id"))
        fetch_times = spool(
            _aggregate_fetch_times(
                times_table.lookup(affected_keys).unionByName(batch_df)
            )
        )
        times_table.replace(affected_keys, fetch_times)
        lags_table.replace(affected_keys, _compute_lags(fetch_times))

    writer = foreach_batch_writer(fetches, merge_batch)
    return StreamingTable(start(spark, writer, folder, every), lags_table.read)
