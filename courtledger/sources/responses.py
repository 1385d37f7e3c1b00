"""Parse raw responses from the statistics API.

Each request returns a chain of cursor-paginated pages. Each body is an envelope with the records
in `data` and the cursor of the next page in `meta.next_cursor`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from courtledger.functions.json_values import ANY_OBJECT
from courtledger.operators.chains import traverse_chains
from courtledger.operators.groups import get_latest_per_key
from courtledger.schemas import STRING
from courtledger.sources.documents import (
    PLACEHOLDER_TYPE,
    get_value_at_path,
    with_document,
    with_settled,
)
from courtledger.sources.json_text import extract_data_elements

RAW_JSON_TYPE = STRING

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_ENVELOPE_COLUMNS = ["is_valid", "has_meta", "records", "next_cursor"]
_PAGE_COLUMNS = ["request_id", "response_id", "page_cursor", *_ENVELOPE_COLUMNS]


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response body and add its envelope columns.

    Adds `is_valid` (status 200 and a JSON object), `has_meta`, `records` (the data array's length)
    and `next_cursor` as a string. The last two are null unless a successful response has them.
    """
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    record_count = array_size(
        get_value_at_path("$.data", ArrayType(PLACEHOLDER_TYPE))
    ).cast("bigint")
    return with_settled(
        with_document(responses),
        is_valid=is_success & get_value_at_path("$", ANY_OBJECT).isNotNull(),
        has_meta=is_success & get_value_at_path("$.meta", ANY_OBJECT).isNotNull(),
        records=when(is_success, record_count),
        next_cursor=when(is_success, get_value_at_path("$.meta.next_cursor", STRING)),
    )


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Parse the envelopes of responses with status 200."""
    return parse_envelopes(responses.filter(col("http_status") == HTTP_OK))


def explode_page_entries(responses: DataFrame, record_type: DataType) -> DataFrame:
    """Parse successful responses in a single pass into one row per element, or per page with none.

    Each data element has its page's columns, a 0-based `position` and its value as `record` (raw
    text if `record_type` is `RAW_JSON_TYPE`). Pages without a data array retain their `body`.
    """
    data = (
        extract_data_elements("body")
        if record_type == RAW_JSON_TYPE
        else get_value_at_path("$.data", ArrayType(record_type))
    )
    body = when(isnull("records"), col("body")).alias("body")
    return (
        parse_successful_responses(responses)
        .select(*_PAGE_COLUMNS, body, when(isnotnull("records"), data).alias("data"))
        .select(
            *_PAGE_COLUMNS, "body", posexplode_outer("data").alias("position", "record")
        )
    )


def get_pages_from_entries(entries: DataFrame) -> DataFrame:
    """Return one row per page from exploded page entries."""
    return entries.filter(isnull("position") | (col("position") == 0))


def resolve_pagination_chain(pages: DataFrame) -> DataFrame:
    """Return the successful pages in each request's chain, with a 0-based `step` and no body.

    If a page has several successful responses, the latest is used. Traversal continues through
    pages without data and stops at an invalid body, a null cursor, a missing page or a cycle.
    """
    responses = pages.select(*_PAGE_COLUMNS)
    latest_responses = get_latest_per_key(
        responses, ["request_id", "page_cursor"], version="response_id"
    )
    return traverse_chains(latest_responses, "request_id", "page_cursor", "next_cursor")
