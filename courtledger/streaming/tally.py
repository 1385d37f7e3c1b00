"""Persistent counts that apply each micro-batch exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from courtledger.schemas import BIGINT, struct_of
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.workspace import spool

_BATCH_ID_COLUMN = "batch_id"


class IdempotentCountTable:
    """A table of running totals for the `counts` columns, with one row per `key`.

    Each row stores the ID of the last batch applied to it, so replaying a batch after a restart
    does not double-count rows that were already updated.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: StructType, counts: Sequence[str]
    ):
        schema = StructType(
            [*key, *struct_of(**dict.fromkeys([*counts, _BATCH_ID_COLUMN], BIGINT))]
        )
        self._table = KeyedTable(spark, folder, schema, key.fieldNames())
        self._counts = counts

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read().drop(_BATCH_ID_COLUMN)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply one batch's `deltas`, which may be negative and may contain duplicate keys."""
        key_columns = self._table.key
        deltas = spool(deltas)
        affected_keys = self._table.touch(deltas.select(*key_columns))
        existing = spool(self._table.lookup(affected_keys))
        unapplied = deltas.join(
            existing.filter(col(_BATCH_ID_COLUMN) == batch_id), key_columns, "left_anti"
        )
        totals = (
            unapplied.unionByName(existing.drop(_BATCH_ID_COLUMN))
            .groupBy(*key_columns)
            .agg(*[F.sum(column).alias(column) for column in self._counts])
        )
        self._table.replace(
            affected_keys,
            totals.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast(BIGINT)),
        )
