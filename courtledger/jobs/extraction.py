"""Jobs that read raw API responses and follow each request's pagination chain.

Each response body is parsed once into a table of page entries. Resolving the chain reads only that
table's lightweight columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from courtledger.errors import require_no_violations
from courtledger.jobs.publishing import Outputs, publish
from courtledger.operators.groups import colocate_by_keys
from courtledger.plans.results import build_match_results
from courtledger.quality.extraction import COMPLETE, audit_pagination
from courtledger.sinks.parquet import write_table
from courtledger.sinks.team_landing import (
    LANDING_KEYS,
    count_landed_records,
    add_order_field,
    write_landing,
)
from courtledger.sources.deliveries import (
    COMBINED_RECORD_SCHEMA,
    GAMES,
    STATS,
    GAME_TEAM_KEYS,
    split_records,
    cast_records,
)
from courtledger.sources.responses import (
    RAW_JSON_TYPE,
    explode_page_entries,
    get_pages_from_entries,
    resolve_pagination_chain,
)
from courtledger.workspace import spool


def _get_request_pages(requests: DataFrame, entries: DataFrame) -> DataFrame:
    request_keys = requests.select("request_id", *LANDING_KEYS)
    return spool(
        resolve_pagination_chain(get_pages_from_entries(entries)).join(
            request_keys, "request_id"
        )
    )


def _extract_page_elements(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the data elements of `pages`, with the endpoint and team of their request."""
    elements = entries.filter(isnotnull("position"))
    return elements.join(pages.select("response_id", *LANDING_KEYS), "response_id")


def _get_skipped_pages(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the visited pages that have no data array, along with their response bodies."""
    reason = when(col("is_valid"), "no_data").otherwise("malformed").alias("reason")
    bodies = entries.filter(isnull("records")).select("response_id", "body")
    return bodies.join(pages.filter(isnull("records")), "response_id").select(
        *LANDING_KEYS, "request_id", "response_id", "page_cursor", reason, "body"
    )


def _manifest(requests: DataFrame, pages: DataFrame) -> DataFrame:
    counts_by_request = pages.groupBy("request_id").agg(
        count("records").alias("pages"),
        F.sum("records").alias("records"),
        count_if(isnull("records")).alias("skipped_pages"),
    )
    count_columns = ["pages", "records", "skipped_pages"]
    return (
        requests.join(counts_by_request, "request_id", "left")
        .fillna(0, subset=count_columns)
        .groupBy(*LANDING_KEYS)
        .agg(
            count("*").alias("requests"),
            *[F.sum(column).alias(column) for column in count_columns],
            count_if(col("pages") == 0).alias("empty_requests"),
        )
    )


def land_responses(
    requests: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the raw records from all visited pages to the landing zone and return the manifest.

    Overwrites the files for each requested endpoint and team in `output_dir/records`, which can be
    used as input for `publish_results_from_files`. Pages without data go to `output_dir/quarantine`
    and the manifest to `output_dir/manifest`. Raises `FeedError` if the landed record counts do not
    match the manifest.
    """
    entries = spool(explode_page_entries(responses, RAW_JSON_TYPE))
    pages = _get_request_pages(requests, entries)
    manifest = write_table(_manifest(requests, pages), f"{output_dir}/manifest")
    write_table(_get_skipped_pages(pages, entries), f"{output_dir}/quarantine")

    partitions = manifest.select(*LANDING_KEYS)
    records_dir = f"{output_dir}/records"
    record = add_order_field(col("record"), col("response_id"), col("position")).alias(
        "record"
    )
    write_landing(
        _extract_page_elements(pages, entries).select(*LANDING_KEYS, record),
        partitions,
        records_dir,
    )

    record_counts = manifest.join(
        count_landed_records(partitions, records_dir), LANDING_KEYS
    )
    require_no_violations(
        record_counts.filter(col("records") != col("landed")).select(
            *LANDING_KEYS, "records", "landed"
        ),
        "Landings that differ from the manifest",
    )
    return manifest


def _walked(
    requests: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return game and stat requests, their visited pages, and the typed entries of all pages."""
    requests = requests.filter(col("endpoint").isin(GAMES, STATS))
    entries = spool(
        cast_records(explode_page_entries(responses, COMBINED_RECORD_SCHEMA))
    )
    return requests, _get_request_pages(requests, entries), entries


def _extract_page_records(pages: DataFrame, entries: DataFrame) -> DataFrame:
    return _extract_page_elements(pages, entries).withColumns(
        {"kind": col("endpoint"), "version": struct("response_id", "position")}
    )


def extract_response_records(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the typed records from all visited pages, with `kind` and `version` columns."""
    _, pages, entries = _walked(requests, responses)
    return _extract_page_records(pages, entries)


def publish_results_from_responses(
    requests: DataFrame,
    responses: DataFrame,
    targets: DataFrame,
    outputs: Outputs,
    reports_dir: str,
) -> DataFrame:
    """Publish match results from the records on all visited pages.

    Record versions are ordered by response ID, then by position within the page. Pages without data
    are reported in `reports_dir/skipped_pages`, and requests with incomplete pagination in
    `reports_dir/broken_calls`.
    """
    requests, pages, entries = _walked(requests, responses)
    write_table(_get_skipped_pages(pages, entries), f"{reports_dir}/skipped_pages")
    pagination_audit = audit_pagination(requests, pages)
    write_table(
        pagination_audit.filter(col("ending") != COMPLETE),
        f"{reports_dir}/broken_calls",
    )

    games, stats = split_records(_extract_page_records(pages, entries))
    return publish(
        build_match_results(games, colocate_by_keys(stats, GAME_TEAM_KEYS), targets),
        outputs,
    )
