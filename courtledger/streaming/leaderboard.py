"""Streaming leaderboard of how often each player led their team in each of the four metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtledger.jobs.upkeep import STAT_FIELDS
from courtledger.operators.groups import get_latest_per_key
from courtledger.plans.box_scores import find_team_leaders
from courtledger.plans.dashboard import IMPACT_COLUMNS, count_leads_by_metric
from courtledger.plans.targets import filter_to_targets
from courtledger.schemas import STRING, struct_of
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sources.deliveries import GAME_TEAM_KEYS
from courtledger.streaming.live import StreamingTable, foreach_batch_writer, start
from courtledger.streaming.tally import IdempotentCountTable
from courtledger.workspace import spool

_COUNT_COLUMNS = [*IMPACT_COLUMNS.values(), "total"]


def start_leaderboard_stream(
    stats: DataFrame,
    targets: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Count each player's leads in a stream of stat deliveries, retracting superseded leads.

    Each micro-batch applies a delta: the affected games' current leads minus their previous leads.
    Their latest stat lines are stored only afterwards, so a retried batch never double-counts.
    """
    spark = stats.sparkSession
    stats = stats.select("game_id", *STAT_FIELDS)
    leaderboard = IdempotentCountTable(
        spark, f"{folder}/board", struct_of(player=STRING), _COUNT_COLUMNS
    )
    stats_table = KeyedTable(spark, f"{folder}/stats", stats.schema, ["game_id"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_stats = filter_to_targets(batch_df, targets)
        affected_keys = stats_table.touch(new_stats.select("game_id"))
        previous_stats = spool(stats_table.lookup(affected_keys))
        latest_stats = spool(
            get_latest_per_key(
                previous_stats.unionByName(new_stats), [*GAME_TEAM_KEYS, "player"]
            )
        )

        retractions = _count_leads(previous_stats).withColumns(
            {column: -col(column) for column in _COUNT_COLUMNS}
        )
        leaderboard.add(_count_leads(latest_stats).unionByName(retractions), batch_id)
        stats_table.replace(affected_keys, latest_stats)

    writer = foreach_batch_writer(stats, merge_batch)
    return StreamingTable(
        start(spark, writer, folder, trigger_interval),
        lambda: leaderboard.read().filter("total > 0"),
    )


def _count_leads(stats: DataFrame) -> DataFrame:
    return count_leads_by_metric(
        find_team_leaders(stats.withColumnRenamed("game_id", "match_id"))
    )
