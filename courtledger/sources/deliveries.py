"""Flattened game and stat deliveries, the two inputs that every plan starts from.

The feed delivers a record many times: as duplicates, in-game updates and corrections. Regardless
of the source stage, each delivery is flattened to one row whose `version` column is higher for
later deliveries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from courtledger.functions.json_values import declared_field, to_variant_schema
from courtledger.functions.names import full_name
from courtledger.schemas import (
    GAME_RECORD_SCHEMA,
    LANDING_ORDER_SCHEMA,
    METRICS,
    SIDES,
    STAT_RECORD_SCHEMA,
    struct_of,
)

GAMES = "games"
STATS = "stats"

# Grouping keys for the stat deliveries that make up one box score.
GAME_TEAM_KEYS = ["game_id", "team_id"]

# Schema for parsing a JSON record before its kind is known: the union of game and stat fields.
_FIELDS = [*GAME_RECORD_SCHEMA, *STAT_RECORD_SCHEMA, *LANDING_ORDER_SCHEMA]
COMBINED_RECORD_SCHEMA = to_variant_schema(
    struct_of(**{field.name: field.dataType for field in _FIELDS})
)


def flatten_game_deliveries(games: DataFrame) -> DataFrame:
    """Flatten the typed games table, using `fetched_at` as the version."""
    return games.select(
        col("id").alias("game_id"),
        "game_date",
        "season",
        "status",
        "postseason",
        *[f"{side}_team_id" for side in SIDES],
        *[col(f"{side}_team.full_name").alias(f"{side}_team_name") for side in SIDES],
        *[col(f"{side}_team.name").alias(f"{side}_team_nickname") for side in SIDES],
        *[f"{side}_team_score" for side in SIDES],
        "fetched_at",
        col("fetched_at").alias("version"),
    )


def flatten_stat_deliveries(player_stats: DataFrame) -> DataFrame:
    """Flatten the typed stats table, versioning by `fetched_at` with `id` as the tiebreaker."""
    return player_stats.select(
        col("id").alias("stat_id"),
        "game_id",
        "game.game_date",
        "game.season",
        "team_id",
        col("team.full_name").alias("team_name"),
        "player_id",
        full_name(col("player.first_name"), col("player.last_name")).alias("player"),
        "time_played",
        *METRICS,
        "fetched_at",
        struct("fetched_at", "id").alias("version"),
    )


def game_from_json(record: Column) -> Column:
    """Convert a JSON game record to a flat struct, using `flatten_game_deliveries` column names."""
    get_field = partial(declared_field, record, GAME_RECORD_SCHEMA)
    return struct(
        get_field("id").alias("game_id"),
        *[get_field(name).alias(name) for name in ("game_date", "season", "status")],
        *[
            get_field(f"{side}_team.{source_field}").alias(f"{side}_team_{suffix}")
            for side in SIDES
            for source_field, suffix in (("id", "id"), ("full_name", "name"))
        ],
        *[
            get_field(f"{side}_team_score").alias(f"{side}_team_score")
            for side in SIDES
        ],
    )


def stat_from_json(record: Column) -> Column:
    """Convert a JSON stat record to a flat struct, using `flatten_stat_deliveries` column names."""
    get_field = partial(declared_field, record, STAT_RECORD_SCHEMA)
    return struct(
        get_field("id").alias("stat_id"),
        get_field("game.id").alias("game_id"),
        get_field("team.id").alias("team_id"),
        get_field("team.full_name").alias("team_name"),
        get_field("player.id").alias("player_id"),
        full_name(get_field("player.first_name"), get_field("player.last_name")).alias(
            "player"
        ),
        *[get_field(metric).alias(metric) for metric in METRICS],
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Replace `record` (of type `COMBINED_RECORD_SCHEMA`) with typed `game` and `stat` structs."""
    record = col("record")
    typed_columns = {"game": game_from_json(record), "stat": stat_from_json(record)}
    return records.withColumns(typed_columns).drop("record")


def split_records(
    records: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split typed records by `kind` into game deliveries and stat deliveries."""
    games = records.filter(col("kind") == GAMES).select(
        "game.*", "version", *extra_columns
    )
    stats = records.filter(col("kind") == STATS).select(
        "stat.*", "version", *extra_columns
    )
    return games, stats
