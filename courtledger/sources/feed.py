"""Batch and streaming readers for the feed's Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators.groups import colocate_by_keys
from courtledger.schemas import FEED_SCHEMAS
from courtledger.sources import deliveries

_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Feed:
    """Reader for a folder that stores each feed table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self._spread_bodies(self._scan(name), name)

    def stream(self, name: str, bytes_per_batch: int = _BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
        # The file stream source accepts a single file only when it is matched by a glob pattern.
        stream_df = (
            self.spark.readStream.schema(FEED_SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{self.folder}/{name}[.]parquet")
        )
        return self._spread_bodies(stream_df, name)

    def games(self) -> DataFrame:
        """Return all game deliveries."""
        return deliveries.flatten_game_deliveries(self.table("games"))

    def stats(self) -> DataFrame:
        """Return all stat deliveries."""
        return deliveries.flatten_stat_deliveries(self.table("player_stats"))

    def stats_by(self, keys: Sequence[str]) -> DataFrame:
        """Return all stat deliveries, colocated for a plan whose groupings all include `keys`."""
        return colocate_by_keys(self.stats(), keys)

    def targets(self) -> DataFrame:
        """Return the teams to report on."""
        return self.table("target_teams")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _spread_bodies(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a table of JSON bodies if it has fewer input splits than there are cores.

        Spark sizes splits by bytes on disk, which understates the cost of parsing compressed JSON.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            "body" in df.columns
            and self._scan(name).rdd.getNumPartitions() < parallelism
        ):
            return df.repartition(parallelism, df.columns[0])
        return df
