"""Incremental updates to stored match results: upserts by game and backfills by season."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct
from pyspark.sql.types import StructField, StructType

from courtledger.operators.groups import (
    GroupingStrategy,
    colocate_by_keys,
    get_latest_per_key,
    semi_join,
    not_matching,
)
from courtledger.plans.results import build_match_results
from courtledger.schemas import INT, MATCH_RESULTS_SCHEMA, METRICS, SIDES
from courtledger.session import run_concurrently
from courtledger.sinks.keyed_table import KeyedTable, Update
from courtledger.sinks.parquet import read_table, overwrite_partitions, write_table
from courtledger.sources.deliveries import GAME_TEAM_KEYS
from courtledger.workspace import cached, materialize, spool

# Delivery fields required to compute match results, in addition to `game_id`.
GAME_FIELDS = [
    *[f"{side}_team_{field}" for side in SIDES for field in ("id", "name", "score")],
    "version",
]
STAT_FIELDS = ["team_id", "team_name", "player", *METRICS, "version"]

_KINDS = ("game", "stat")


def build_increment(
    games: DataFrame, stats: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union batch or streaming game and stat deliveries into the `ResultStore` input schema."""
    games = games.select("game_id", *extra_columns, struct(*GAME_FIELDS).alias("game"))
    stats = stats.select("game_id", *extra_columns, struct(*STAT_FIELDS).alias("stat"))
    return games.unionByName(stats, allowMissingColumns=True)


def _get_changed_game_versions(
    versions: DataFrame, grouping: GroupingStrategy, source_columns: list[str]
) -> DataFrame:
    """Return the latest `versions` for each game where at least one of them is not yet stored."""
    kind_flags = [isnull(kind) for kind in _KINDS]
    # These columns duplicate most of each row, so add them after the shuffle.
    dedup_columns = {
        "line": struct(*kind_flags, "stat.team_id", "stat.team_name", "stat.player"),
        "version": struct(expr("game.version AS game"), "stat.version", "is_known"),
    }
    ordered_df = grouping.gather_in_order(versions).withColumns(dedup_columns)
    latest_df = get_latest_per_key(ordered_df, [*source_columns, "line"]).drop(
        *dedup_columns
    )
    latest_df = latest_df if grouping.balanced else spool(latest_df)
    flagged_df = grouping.annotate(latest_df, {"all_known": F.min("is_known")})
    return flagged_df.filter("NOT all_known").drop("is_known", "all_known")


@dataclass(frozen=True)
class ResultStore:
    """Match results maintained by merging incremental batches of deliveries in any order.

    Correcting one stat line changes a box score that also depends on earlier lines, so the store
    also keeps the latest version of every delivery. Only games with a newer version are written.
    Merges are therefore idempotent: replaying an increment writes nothing, and retrying an
    interrupted merge completes it.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return the current match results."""
        return self._results.read()

    def merge(
        self,
        increment: DataFrame,
        targets: DataFrame,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert an increment and recompute the results of the affected games.

        Any extra columns in `increment` identify the source, and versions are tracked per source.
        Stored deliveries that match a row of `withdrawn` on game ID and source are deleted.
        """
        delivery_table = KeyedTable(
            self.spark, f"{self.folder}/deliveries", increment.schema, ["game_id"]
        )
        source_keys = increment.drop("game", "stat")
        withdrawn = source_keys.limit(0) if withdrawn is None else withdrawn
        games_with_deletes = withdrawn.select("game_id")
        if delivery_table.is_new():
            existing_df = delivery_table.read()
        elif affected_keys := delivery_table.touch(
            increment.select("game_id").union(games_with_deletes)
        ):
            existing_df = delivery_table.lookup(affected_keys)
        else:
            return

        retained_df = not_matching(existing_df, withdrawn).withColumn(
            "is_known", lit(True)
        )
        # A row with no game or stat payload marks a game that had deliveries deleted.
        changes_df = increment.unionByName(
            games_with_deletes, allowMissingColumns=True
        ).dropna(subset=["game_id"])
        versions = retained_df.unionByName(
            changes_df.withColumn("is_known", lit(False))
        )
        grouping = GroupingStrategy.measure(versions, ["game_id"])
        with cached(
            _get_changed_game_versions(versions, grouping, source_keys.columns)
        ) as latest_df:
            self._replace_games(
                delivery_table, latest_df, targets, in_order=grouping.balanced
            )

    def _replace_games(
        self,
        delivery_table: KeyedTable,
        latest_df: DataFrame,
        targets: DataFrame,
        in_order: bool,
    ) -> None:
        """Replace the stored deliveries and results for the games in `latest_df`.

        If `in_order` is true, the rows are already grouped and sorted, so they are not shuffled.
        """
        changed_keys = delivery_table.touch(latest_df.select("game_id"))
        if not changed_keys:
            return

        games, stats = (
            latest_df.filter(isnotnull(kind)).select("game_id", f"{kind}.*")
            for kind in _KINDS
        )

        def prepare_results() -> Update:
            colocated_stats = (
                stats if in_order else colocate_by_keys(stats, GAME_TEAM_KEYS)
            )
            results = build_match_results(
                games, colocated_stats, targets, in_place=in_order
            )
            # Sorting the delta scans it twice, so materialize it to avoid recomputing box scores.
            return self._results.prepare(changed_keys, spool(results))

        deliveries = latest_df.dropna(how="all", subset=list(_KINDS))
        write_tasks = prepare_results, partial(
            delivery_table.prepare, changed_keys, deliveries, in_order
        )
        results_update, deliveries_update = run_concurrently(self.spark, write_tasks)
        # Commit the deliveries last: until then, a retry still treats the increment as new.
        self._results.publish(results_update)
        delivery_table.publish(deliveries_update)

    @property
    def _results(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/results", MATCH_RESULTS_SCHEMA, ["match_id"]
        )


@dataclass(frozen=True)
class SeasonStore:
    """Match results stored as a Parquet table partitioned by season."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return the stored results for all seasons."""
        schema = StructType([StructField("season", INT), *MATCH_RESULTS_SCHEMA])
        return read_table(self.spark, self.folder, schema)

    def rebuild(self, games: DataFrame, stats: DataFrame, targets: DataFrame) -> None:
        """Recompute and overwrite all seasons."""
        write_table(
            build_match_results(games, stats, targets, ["season"]),
            self.folder,
            ["season"],
        )

    def backfill(
        self, games: DataFrame, stats: DataFrame, targets: DataFrame, season: int
    ) -> None:
        """Overwrite one season's partition, even if the new result is empty.

        Existing rows are kept until their replacements have been materialized.
        """
        # A correction can move a game to another season, so any game with a delivery for this
        # season is a candidate.
        candidate_ids = spool(
            games.filter(col("season") == season).select("game_id").distinct()
        )
        games = semi_join(games, candidate_ids)
        stats = semi_join(stats, candidate_ids)
        season_results = build_match_results(games, stats, targets, ["season"]).filter(
            col("season") == season
        )
        overwrite_partitions(
            materialize(season_results), self.folder, "season", [season]
        )
