"""Reconcile the typed tables with the records collected from landing files and API responses."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    equal_null,
    explode,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from courtledger.operators.groups import get_latest_per_key
from courtledger.schemas import METRICS, SIDES
from courtledger.sources.deliveries import GAMES, STATS

# Game deliveries and stat deliveries.
Deliveries = tuple[DataFrame, DataFrame]

_COMPARED_FIELDS = {
    GAMES: [f"{side}_team_{field}" for field in ("id", "score") for side in SIDES],
    STATS: ["game_id", "team_id", "player_id", *METRICS],
}
_RECORD_KEYS = ["kind", "record_id"]


def find_field_mismatches(
    collected: Mapping[str, Deliveries], stored: Deliveries
) -> DataFrame:
    """Return the fields where each source's latest record differs from the stored record.

    A record missing from `stored` yields a single row, for the field 'id'. Comparisons are
    null-safe.
    """
    source_records = reduce(
        DataFrame.union,
        (
            _get_latest_records(deliveries).withColumn("source", lit(source))
            for source, deliveries in collected.items()
        ),
    )
    stored_records = _get_latest_records(stored).withColumnRenamed("fields", "stored")
    id_only_fields = create_map(lit("id"), "record_id")
    fields = when(isnull("stored"), id_only_fields).otherwise(col("fields"))
    exploded_fields = explode(fields).alias("field_name", "collected_value")
    return (
        source_records.join(stored_records, _RECORD_KEYS, "left")
        .select("source", *_RECORD_KEYS, exploded_fields, "stored")
        .withColumn("stored_value", col("stored")[col("field_name")])
        .filter(~equal_null("collected_value", "stored_value"))
        .drop("stored")
    )


def _get_latest_records(deliveries: Deliveries) -> DataFrame:
    """Return the latest record for each non-null id, with the compared `fields` as a map."""

    def get_latest_for_kind(df: DataFrame, kind: str, record_id: Column) -> DataFrame:
        records_with_id = df.withColumn("record_id", record_id).dropna(
            subset=["record_id"]
        )
        fields = map_from_arrays(
            lit(_COMPARED_FIELDS[kind]), array(*_COMPARED_FIELDS[kind])
        )
        return get_latest_per_key(records_with_id, ["record_id"]).select(
            lit(kind).alias("kind"), "record_id", fields.alias("fields")
        )

    games, stats = deliveries
    return get_latest_for_kind(games, GAMES, col("game_id")).union(
        get_latest_for_kind(stats, STATS, col("stat_id"))
    )
