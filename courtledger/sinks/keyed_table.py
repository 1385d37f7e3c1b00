"""A merge-on-read Parquet table that replaces rows by key, writing only the affected keys.

Each update is written to a new folder in `<folder>/deltas`, containing the new rows for its keys
and tombstones for their older rows. It is committed once the next numbered file in
`<folder>/manifests` lists it, so updates are atomic for readers. Files are never modified or
removed. Deltas not listed in the latest manifest may be deleted once no reader needs them.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from courtledger import filesystem
from courtledger.errors import FeedError
from courtledger.operators.groups import join_back, semi_join, apply_bloom_filter
from courtledger.schemas import BIGINT, BOOLEAN, struct_of
from courtledger.session import create_small_dataframe
from courtledger.workspace import spool

_METADATA_SCHEMA = struct_of(_commit=BIGINT, _is_row=BOOLEAN)
# Maximum number of ids to push down to the scan, which skips non-matching row groups and pages.
_PUSHED_IDS = 1000
# Above this many deltas, all but the first are compacted, which avoids rewriting most of the table.
_MAX_DELTAS = 32


@dataclass(frozen=True)
class AffectedKeys:
    """An update's distinct `keys`, and their `ids` if few enough to push down. Falsy if empty."""

    keys: DataFrame
    ids: list | None

    def __bool__(self) -> bool:
        return self.ids != []


class Update(NamedTuple):
    """A `commit` number and the `deltas` that make up the table once that commit is published."""

    commit: int
    deltas: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with the given `schema` and any number of rows per `key`.

    Rows with a null in any key column are dropped.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the existing table in `folder`."""
        if not (
            manifest_json := filesystem.read_metadata_file(
                spark, f"{folder}/manifests/1"
            )
        ):
            raise FeedError(f"There is no keyed table in {folder}.")
        manifest = json.loads(manifest_json)
        return cls(
            spark, folder, StructType.fromJson(manifest["schema"]), manifest["key"]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        return self._rows(self._newest(self._last_commit()[1]))

    def is_new(self) -> bool:
        """Return True if no update has been published yet."""
        return not filesystem.exists(self.spark, self._manifest(1))

    def touch(self, keys: DataFrame) -> AffectedKeys:
        """Materialize the distinct non-null keys of an update, matching columns by position."""
        distinct_keys = spool(keys.toDF(*self.key).dropna().distinct())
        ids = [row[0] for row in distinct_keys.take(_PUSHED_IDS + 1)]
        return AffectedKeys(distinct_keys, ids if len(ids) <= _PUSHED_IDS else None)

    def lookup(self, affected: AffectedKeys) -> DataFrame:
        """Return the stored rows for the affected keys without shuffling the full table."""
        keys = affected.keys.toDF(*self.key)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if affected.ids and self.schema[self.key[0]].dataType == BIGINT:
                id_literals = ", ".join(f"{key_id}L" for key_id in affected.ids)
                rows = rows.filter(f"{self.key[0]} IN ({id_literals})")
            elif affected.ids is None:
                rows = apply_bloom_filter(rows, keys)
            return semi_join(rows, keys)

        return self._rows(self._newest(self._last_commit()[1], filter_by_keys))

    def replace(self, affected: AffectedKeys, rows: DataFrame) -> None:
        """Replace all rows for the affected keys with `rows`. Keys with no new rows are deleted."""
        if affected:
            self.publish(self.prepare(affected, rows))

    def prepare(
        self, affected: AffectedKeys, rows: DataFrame, in_order: bool = False
    ) -> Update:
        """Stage the delta for a `replace`. It is not visible to readers until it is published.

        Set `in_order` to skip sorting `rows` when they are already sorted by key.
        """
        commit, deltas = self._last_commit()
        entries = rows.dropna(subset=list(self.key)).select(*self.schema.fieldNames())
        entries = entries.withColumn("_is_row", lit(True))
        if deltas:
            tombstones = affected.keys.toDF(*self.key).withColumn("_is_row", lit(False))
            tombstones = tombstones.orderBy(*self.key) if in_order else tombstones
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        return self._write_delta(commit + 1, deltas, entries, in_order)

    def publish(self, update: Update) -> None:
        """Commit a prepared update. Fails if another update was published since it was prepared."""
        commit, deltas = update
        manifest = {
            "key": list(self.key),
            "schema": self.schema.jsonValue(),
            "deltas": deltas,
        }
        filesystem.write_note(self.spark, self._manifest(commit), json.dumps(manifest))
        if len(deltas) > _MAX_DELTAS:
            self.publish(
                self._write_delta(commit + 1, deltas[:1], self._newest(deltas[1:]))
            )

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with the same keys."""
        rows = spool(rows.hint("rebalance"))
        self.replace(self.touch(rows.select(*self.key)), rows)

    def compact(self) -> None:
        """Rewrite the current rows as a single delta, which can be read without a join."""
        commit, deltas = self._last_commit()
        if len(deltas) > 1:
            self.publish(
                self._write_delta(
                    commit + 1, [], self._newest(deltas).filter("_is_row")
                )
            )

    def _rows(self, entries: DataFrame) -> DataFrame:
        return entries.filter("_is_row").select(*self.schema.fieldNames())

    def _scan(self, deltas: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, *_METADATA_SCHEMA])
        if not deltas:
            return create_small_dataframe(self.spark, [], schema)
        folders = [f"{self.folder}/deltas/{delta}" for delta in deltas]
        return self.spark.read.schema(schema).parquet(*folders)

    def _newest(
        self,
        deltas: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply `key_filter` and return each key's entries from the latest delta containing it."""
        entries = key_filter(self._scan(deltas))
        if len(deltas) < 2:
            return entries
        updates_by_key = key_filter(self._scan(deltas[1:])).groupBy(*self.key)
        joined = join_back(
            entries,
            updates_by_key.agg(F.max("_commit").alias("_last")),
            self.key,
            "left",
        )
        return joined.filter("_last IS NULL OR _commit = _last").drop("_last")

    def _write_delta(
        self,
        commit: int,
        base_deltas: Sequence[str],
        entries: DataFrame,
        in_order: bool = False,
    ) -> Update:
        """Write a delta sorted by key and return an update that appends it to `base_deltas`."""
        deltas = [*base_deltas, f"{commit}-{uuid.uuid4().hex}"]
        # Salt the sort key with a row hash so a hot key can be split across tasks.
        sorted_entries = (
            entries
            if in_order
            else entries.orderBy(*self.key, xxhash64(*entries.columns))
        )
        versioned_entries = sorted_entries.withColumn(
            "_commit", lit(commit).cast(BIGINT)
        )
        versioned_entries.write.parquet(f"{self.folder}/deltas/{deltas[-1]}")
        return Update(commit, deltas)

    def _manifest(self, commit: int) -> str:
        return f"{self.folder}/manifests/{commit}"

    def _last_commit(self) -> tuple[int, list[str]]:
        """Return the latest commit number and its deltas.

        Commit numbers are contiguous, so an exponential search avoids a directory listing.
        """
        commit, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._manifest(commit + step)):
                commit, step = commit + step, 2 * step
            else:
                step //= 2
        manifest_json = filesystem.read_metadata_file(
            self.spark, self._manifest(commit)
        )
        return commit, json.loads(manifest_json)["deltas"] if commit else []
