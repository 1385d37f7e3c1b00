"""Test API pagination and response landing. The malformed response bodies are synthetic."""

import json

from courtledger.jobs.extraction import land_responses
from courtledger.quality.queries import (
    cursor_walk,
    request_coverage,
    response_page_audit,
)
from courtledger.schemas import ORDER_FIELD
from tests.comparing import assert_same_rows
from tests.feeds import (
    envelope,
    game_record,
    request,
    response,
    stat_record,
)


def read_requests_and_responses(feed):
    return feed.table("api_requests"), feed.table("api_responses")


def landed_records(path):
    records = json.loads(path.read_text())
    assert all(record.pop(ORDER_FIELD) for record in records)
    return records


def test_page_audit_classifies_responses_and_quarantines_failures(
    spark, feed_of, tmp_path
):
    responses = [
        response(1, None, envelope([{}, 5], 4711)),
        response(2, None, envelope([], 1), status=429),
        response(3, None, envelope([], 1), status=None),
        response(4, None, '{"data": ['),
        response(5, None, envelope({}, "next")),
        response(6, None, {"data": [], "meta": None}),
    ]
    audit = response_page_audit(
        spark, feed_of(api_responses=responses).folder, str(tmp_path)
    )
    assert_same_rows(
        audit.drop("response_id"),
        [
            (1, "ok", 2, "4711"),
            (2, "http_error", None, None),
            (3, "http_error", None, None),
            (4, "malformed", None, None),
            (5, "no_data", None, "next"),
            (6, "no_meta", 0, None),
        ],
    )
    quarantine = spark.read.parquet(f"{tmp_path}/audited_responses/outcome=quarantine")
    assert_same_rows(
        quarantine.select("body"), [(resp["body"],) for resp in responses[1:]]
    )


def test_cursor_walk_reports_every_termination_reason(spark, feed_of):
    responses = [
        response(1, None, envelope([{}] * 9, 8)),
        response(1, None, {"meta": {"next_cursor": 7}}),
        response(1, None, "slow down", status=429),
        response(1, "7", envelope([{}, {}])),
        response(1, "8", envelope([{}] * 9)),
        response(2, None, envelope([{}], "lost")),
        response(3, None, envelope([{}], "a")),
        response(3, "a", "<html>"),
        response(4, None, {"data": [{}]}),
        response(5, None, envelope([], "a")),
        response(5, "a", envelope([{}], "b")),
        response(5, "b", envelope([{}], "a")),
    ]
    feed = feed_of(api_requests=map(request, range(1, 7)), api_responses=responses)
    assert_same_rows(
        cursor_walk(spark, feed.folder),
        [
            (1, "complete", 2, 2, None),
            (2, "missing_page", 1, 1, "lost"),
            (3, "malformed", 2, 1, "a"),
            (4, "no_meta", 1, 1, None),
            (5, "loop", 3, 2, None),
            (6, "missing_page", 0, 0, None),
        ],
    )


def test_coverage_counts_distinct_records_for_requested_games(spark, feed_of):
    page = envelope([stat_record(game_id, 1, "Ann") for game_id in (10, 10, 12)])
    feed = feed_of(
        api_requests=[
            request(1, "stats", game_ids=[10, 11, 10, None]),
            request(2, "stats", game_ids=[10, 12]),
        ],
        api_responses=[response(1, None, page), response(1, "stray", page)],
    )
    assert_same_rows(
        request_coverage(spark, feed.folder),
        [(1, 10, 2, 2), (1, 11, 1, 0), (1, 12, 1, 0)],
    )


def test_landing_preserves_all_fields_and_overwrites_only_requested_teams(
    spark, feed_of, tmp_path
):
    record = game_record(1, venue={"name": "Hall\nB", "roof": None}, rating=4.25)
    first_feed = feed_of(
        api_requests=[request(team_id, team_id=team_id) for team_id in (1, 2)],
        api_responses=[
            response(team_id, None, envelope([record])) for team_id in (1, 2)
        ],
    )
    land_responses(*read_requests_and_responses(first_feed), str(tmp_path))
    second_feed = feed_of(
        api_requests=[request(3, team_id=2)], api_responses=[response(3, None, "{}")]
    )
    manifest = land_responses(*read_requests_and_responses(second_feed), str(tmp_path))

    assert_same_rows(manifest, [("games", 2, 1, 0, 0, 1, 1)])
    assert landed_records(tmp_path / "records/games/1_games.json") == [record]
    assert landed_records(tmp_path / "records/games/2_games.json") == []
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(quarantine.select("reason", "body"), [("no_data", "{}")])


def test_landing_preserves_raw_json_text(spark, feed_of, tmp_path):
    fields = (
        '"z": 1e400, "a": 0.12345678901234567890123456789012345678901, "e": "e\\u0301 "'
    )
    body = f'{{"data": 1, "data": [{{{fields}}}, {{ }}, [{{"id": 1}}], null, "}}"]}}'
    feed = feed_of(
        api_requests=[request(1), request(2, "../odd_games")],
        api_responses=[response(request_id, None, body) for request_id in (1, 2)],
    )
    manifest = land_responses(*read_requests_and_responses(feed), str(tmp_path))
    assert_same_rows(manifest.select("records"), [(5,), (5,)])
    (path,) = tmp_path.rglob("*_games.json")
    assert fields in path.read_text() and [[{"id": 1}]] in json.loads(path.read_text())
