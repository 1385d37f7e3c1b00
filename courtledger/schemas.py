"""Explicit schemas for the feed and the published results. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Points, rebounds, assists and blocks, and the result columns for their totals and leaders.
METRICS = ("pts", "reb", "ast", "blk")
TOTAL_COLUMNS = {metric: f"total_{metric}" for metric in METRICS}
LEADER_COLUMNS = {
    "pts": "best_scorer",
    "reb": "best_rebounder",
    "ast": "best_assist",
    "blk": "best_blocker",
}

SIDES = ("home", "visitor")
FINAL_STATUS = "Final"

_TEAM_FIELDS = {"full_name": STRING, "name": STRING, "abbreviation": STRING}
_SCHEDULE_FIELDS = {"game_date": DATE, "season": INT}

# Fields read from the API's JSON records, where foreign keys are inside nested objects.
GAME_RECORD_SCHEMA = struct_of(
    id=BIGINT,
    **_SCHEDULE_FIELDS,
    status=STRING,
    home_team=struct_of(id=BIGINT, full_name=STRING),
    visitor_team=struct_of(id=BIGINT, full_name=STRING),
    home_team_score=BIGINT,
    visitor_team_score=BIGINT,
)
STAT_RECORD_SCHEMA = struct_of(
    id=BIGINT,
    game=struct_of(id=BIGINT),
    team=struct_of(id=BIGINT, full_name=STRING),
    player=struct_of(id=BIGINT, first_name=STRING, last_name=STRING),
    **dict.fromkeys(METRICS, BIGINT),
)

# Ordering field added when a record is landed. A higher value indicates a newer version.
ORDER_FIELD = "courtledger_order"
LANDING_ORDER_SCHEMA = struct_of(**{ORDER_FIELD: struct_of(fetch=BIGINT, place=BIGINT)})

FEED_SCHEMAS = {
    "teams": struct_of(
        id=BIGINT,
        full_name=STRING,
        nickname=STRING,
        city=STRING,
        abbreviation=STRING,
        league=STRING,
    ),
    "target_teams": struct_of(list_order=BIGINT, team_name=STRING),
    "games": struct_of(
        id=BIGINT,
        **_SCHEDULE_FIELDS,
        status=STRING,
        postseason=BOOLEAN,
        home_team_id=BIGINT,
        visitor_team_id=BIGINT,
        home_team=struct_of(**_TEAM_FIELDS),
        visitor_team=struct_of(**_TEAM_FIELDS),
        home_team_score=BIGINT,
        visitor_team_score=BIGINT,
        fetched_at=TIMESTAMP,
    ),
    "player_stats": struct_of(
        id=BIGINT,
        game_id=BIGINT,
        team_id=BIGINT,
        player_id=BIGINT,
        game=struct_of(**_SCHEDULE_FIELDS),
        team=struct_of(**_TEAM_FIELDS),
        player=struct_of(first_name=STRING, last_name=STRING, position=STRING),
        time_played=STRING,
        **dict.fromkeys([*METRICS, "stl", "fgm", "fga"], BIGINT),
        fetched_at=TIMESTAMP,
    ),
    "landing_files": struct_of(file_path=STRING, modified_at=TIMESTAMP, body=STRING),
    "api_requests": struct_of(
        request_id=BIGINT,
        endpoint=STRING,
        team_id=BIGINT,
        season=INT,
        game_ids=ArrayType(BIGINT),
        started_at=TIMESTAMP,
    ),
    "api_responses": struct_of(
        response_id=BIGINT,
        request_id=BIGINT,
        page_cursor=STRING,
        http_status=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
}

MATCH_RESULTS_SCHEMA = struct_of(
    match_id=BIGINT,
    team_id=BIGINT,
    team_name=STRING,
    game_points=BIGINT,
    **dict.fromkeys(TOTAL_COLUMNS.values(), BIGINT),
    **dict.fromkeys(LEADER_COLUMNS.values(), STRING),
)
