"""Check the collector's API requests for response validity, complete pagination and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from courtledger.functions.json_values import declared_field, to_variant_schema
from courtledger.functions.rules import first_matching_rule
from courtledger.schemas import BIGINT, struct_of
from courtledger.sources.deliveries import STATS
from courtledger.sources.responses import HTTP_OK, parse_envelopes, explode_page_entries

OK = "ok"
COMPLETE = "complete"

_STAT_IDS_SCHEMA = struct_of(id=BIGINT, game=struct_of(id=BIGINT))


def audit_pages(responses: DataFrame) -> DataFrame:
    """Assign a `verdict` to each response, keeping its `body` only if the verdict is not 'ok'."""
    failure_rules = {
        "http_error": ~col("http_status").eqNullSafe(HTTP_OK),
        "malformed": ~col("is_valid"),
        "no_data": col("records").isNull(),
        "no_meta": ~col("has_meta"),
    }
    return (
        parse_envelopes(responses)
        .withColumn("verdict", first_matching_rule(failure_rules, otherwise=OK))
        .withColumn("body", when(col("verdict") != OK, col("body")))
        .select(
            "response_id", "request_id", "verdict", "records", "next_cursor", "body"
        )
    )


def audit_pagination(requests: DataFrame, visited_pages: DataFrame) -> DataFrame:
    """Report why each request's pagination ended, its page and record counts, and a resume cursor.

    `visited_pages` comes from `resolve_pagination_chain` and is read twice. A request without a
    successful first page ends as 'missing_page' with a null cursor, which restarts from the first
    page.
    """
    page = struct("page_cursor", "next_cursor", "is_valid", "has_meta")
    request_summaries = (
        visited_pages.groupBy("request_id")
        .agg(
            count("*").alias("pages"),
            F.sum("records").alias("records"),
            max_by(page, "step").alias("last"),
        )
        .select("request_id", "pages", "records", "last.*")
    )
    visited_cursors = visited_pages.select(
        "request_id",
        col("page_cursor").alias("next_cursor"),
        lit(True).alias("was_visited"),
    )
    termination_rules = {
        "malformed": ~col("is_valid"),
        "no_meta": ~col("has_meta"),
        COMPLETE: col("has_meta") & col("next_cursor").isNull(),
        "loop": col("was_visited"),
    }
    termination_reason = col("ending")
    resume_cursor = when(termination_reason == "malformed", col("page_cursor")).when(
        termination_reason == "missing_page", col("next_cursor")
    )
    return (
        requests.select("request_id")
        .join(
            request_summaries.join(
                visited_cursors, ["request_id", "next_cursor"], "left"
            ),
            "request_id",
            "left",
        )
        .withColumn(
            "ending", first_matching_rule(termination_rules, otherwise="missing_page")
        )
        .select(
            "request_id",
            termination_reason,
            "pages",
            "records",
            resume_cursor.alias("resume_cursor"),
        )
        .fillna({"pages": 0, "records": 0})
    )


def compute_game_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the distinct stat records returned for each team and game in the stats requests.

    Every successful response counts, even if its request's pagination is incomplete.
    """
    requested_games = (
        requests.filter(col("endpoint") == STATS)
        .select(
            "request_id",
            "team_id",
            explode(array_distinct("game_ids")).alias("game_id"),
        )
        .filter(col("game_id").isNotNull())
    )
    returned_stats = explode_page_entries(
        responses, to_variant_schema(_STAT_IDS_SCHEMA)
    ).select(
        "request_id",
        declared_field(col("record"), _STAT_IDS_SCHEMA, "game.id").alias("game_id"),
        declared_field(col("record"), _STAT_IDS_SCHEMA, "id").alias("stat_id"),
    )
    matched_stats = returned_stats.join(
        requested_games, ["request_id", "game_id"]
    ).drop("request_id")
    return (
        requested_games.unionByName(matched_stats, allowMissingColumns=True)
        .groupBy("team_id", "game_id")
        .agg(
            count("request_id").alias("requests"),
            count_distinct("stat_id").alias("stat_records"),
        )
    )
