"""Tests for reading paginated JSON files. Truncated and corrupted bodies are synthetic test data."""

import json
import os
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from courtledger.jobs.landing import flatten_files, flatten_folder
from courtledger.jobs.queries import landed_games
from courtledger.quality.landing import faulty_files, profile_fields, quarantine_files
from courtledger.session import DUPLICATE_KEYS_SETTING
from courtledger.sources.folder import read_folder
from courtledger.sources.landing import (
    extract_game_records,
    get_invalid_files,
    parse_files,
    extract_stat_records,
)
from tests.comparing import assert_same_rows
from tests.feeds import (
    OPENING_DAY,
    TEAM_NAMES,
    game_record,
    landing_file,
    stat_record,
    write_files,
)


@pytest.fixture
def files_of(feed_of):
    def build(bodies):
        rows = [landing_file(path, body) for path, body in bodies.items()]
        return feed_of(landing_files=rows).table("landing_files")

    return build


def test_flattening_removes_exactly_one_level(files_of, tmp_path):
    valid_cases = {
        "[[1,2,[3,4]],[],5]": (3, 4),
        "[]": (0, 0),
        "[[]]": (1, 0),
        "[null,[null]]": (2, 2),
        '["[1,2]"]': (1, 1),
        '{"a": [1, 2], "a": 3}': (1, 1),
        " null\n": (1, 1),
    }
    invalid_cases = [
        None,
        "",
        " ",
        "[[1],[2",
        "[1] [2]",
        "1, 2",
        "[1]]",
        "{'a': 1}",
        "[NaN]",
        "<html>",
    ]
    files_df = files_of(
        {f"{body}.json": body for body in [*valid_cases, *invalid_cases]}
    )
    assert_same_rows(
        flatten_files(files_df, str(tmp_path)),
        [(f"{body}.json", True, *counts) for body, counts in valid_cases.items()]
        + [(f"{body}.json", False, None, None) for body in invalid_cases],
    )


def random_value(rng, depth):
    value_type = rng.choice(
        ["plain", "array", "array", "object"] if depth else ["plain"]
    )
    if value_type == "plain":
        return rng.choice(
            [None, True, 0, -7, 2**70, 0.25, "", "[1]", '"\\,', "é\n\U0001f3c0"]
        )
    members = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return members if value_type == "array" else dict(zip(["id", "", "a.b"], members))


def test_parsing_matches_python_json_on_fuzzed_documents(spark, files_of, tmp_path):
    rng = Random(4)
    bodies = {}
    expected_invalid = []
    expected_elements = {}
    for i in range(4000):
        text = json.dumps(random_value(rng, depth=3), ensure_ascii=False)
        offset = rng.randrange(2 * len(text))
        inserted_char = rng.choice(["", *'[]{}",: 0\\\t'])
        path = f"{i}.json"
        bodies[path] = text[:offset] + inserted_char + text[offset + rng.randrange(2) :]
        try:
            document = json.loads(bodies[path])
        except ValueError:
            expected_invalid.append((path,))
            continue
        pages = document if isinstance(document, list) else [document]
        flattened = [
            item
            for page in pages
            for item in (page if isinstance(page, list) else [page])
        ]
        expected_elements |= {
            (path, position): item for position, item in enumerate(flattened, start=1)
        }

    files_df = files_of(bodies)
    counts_df = flatten_files(files_df, str(tmp_path))
    assert_same_rows(
        counts_df.filter("NOT is_valid").select("file_path"), expected_invalid
    )
    assert_same_rows(
        get_invalid_files(parse_files(files_df)).select("file_path"), expected_invalid
    )
    lines = [
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/elements").collect()
    ]
    assert {
        (line["file_path"], line["position"]): line["element"] for line in lines
    } == expected_elements


def test_flatten_folder_is_recursive_and_idempotent(spark, tmp_path):
    bodies = {
        "a b/é+%20/deep.json": '[[{"k": "v"}, null], [[7]], "x"]',
        "cut.json": "[[1",
        "a b/em+pty.json": "",
        "transformed_old.json": "[1]",
        "notes.txt": "[1]",
    }
    input_path = write_files(tmp_path / "in put", bodies)
    output_path = str(tmp_path / "out")
    (tmp_path / "in put" / "binary.json").write_bytes(b'["\xff"]')
    for _ in range(2):
        flatten_folder(spark, input_path, output_path)

    lines = [
        json.loads(row.value)
        for row in spark.read.text(f"{output_path}/elements").collect()
    ]
    assert {line["file_path"] for line in lines} == {"a b/é+%20/deep.json"}
    assert sorted((line["position"], line["element"]) for line in lines) == list(
        enumerate([{"k": "v"}, None, [7], "x"], start=1)
    )
    assert_same_rows(
        spark.read.parquet(f"{output_path}/quarantine").select(
            "file_path", "reason", "body"
        ),
        [
            ("cut.json", "malformed", "[[1"),
            ("a b/em+pty.json", "malformed", ""),
            ("binary.json", "unreadable", None),
        ],
    )


def test_flatten_folder_rejects_output_path_inside_input(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        flatten_folder(spark, str(tmp_path), str(tmp_path / "flat"))


def test_type_mismatch_does_not_affect_other_fields(files_of):
    mistyped_game = game_record(
        "7", score=(1.5, True), season=2**40, status=5, home_team=[1], venue={}
    )
    mistyped_stat = stat_record(
        1, 1, 23, "12", id=2**63 - 1, reb=4, ast={"n": 1}, blk=2**63
    )
    files_df = files_of(
        {
            "A_games.json": [[mistyped_game], {"game": game_record(8)}],
            "A_stats.json": mistyped_stat,
        }
    )
    assert_same_rows(
        extract_game_records(files_df).drop("file_path"),
        [
            (None, OPENING_DAY, None, None, None, None, 2, TEAM_NAMES[2], None, None),
            (None,) * 10,
        ],
    )
    assert_same_rows(
        extract_stat_records(files_df),
        [("A_stats.json", 2**63 - 1, 1, 1, TEAM_NAMES[1], "", None, 4, None, None)],
    )


def test_find_bad_files_flags_potential_data_loss(files_of):
    bodies = [[[{}], {}], None, "[{", [[{}, None], [[{}]], 3], [[], []]]
    files_df = files_of({f"{i}_games.json": body for i, body in enumerate(bodies)})
    assert_same_rows(
        faulty_files(files_df).select("file_path", "reason", "records", "strays"),
        [
            ("1_games.json", "unreadable", None, None),
            ("2_games.json", "malformed", None, None),
            ("3_games.json", "stray_elements", 1, 3),
            ("4_games.json", "no_records", 0, 0),
        ],
    )


def test_field_profile_covers_two_nesting_levels(files_of):
    record = {"id": 1, "team": {"id": None, "home": {"city": "x"}}, "tags": [{"a": 1}]}
    files_df = files_of(
        {"A_games.json": [record, record], "B_games.json": {"id": 1.5, "ID": "1"}}
    )
    assert_same_rows(
        profile_fields(files_df).drop("kind"),
        [
            ("id", "number", 3, 2),
            ("ID", "string", 1, 1),
            ("team", "object", 2, 1),
            ("team.id", "null", 2, 1),
            ("team.home", "object", 2, 1),
            ("tags", "array", 2, 1),
        ],
    )


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    paths = [
        "A_games.json",
        "g/_B_games.json",
        "g/.C_games.json",
        "_late/.a/_b/c/D_games.json",
    ]
    folder = write_files(tmp_path, dict.fromkeys(paths, [game_record(1)]))
    paths_df = extract_game_records(read_folder(spark, folder)).select("file_path")
    assert_same_rows(paths_df, [(path,) for path in paths])


def test_document_with_any_trailing_text_is_malformed(files_of):
    suffixes = [
        ',"courtledger: end of document"] junk',
        "]] junk",
        ',0],["x"]]',
        ",",
        ",[2]",
        "}",
    ]
    bodies = [
        prefix + suffix
        for prefix in ('{"id":1}', '[{"id":1}]', "1],[2")
        for suffix in suffixes
    ]
    files_df = files_of({f"{i}_games.json": body for i, body in enumerate(bodies)})
    assert_same_rows(
        faulty_files(files_df).select("reason"), [("malformed",)] * len(bodies)
    )


@pytest.mark.parametrize("page", ["[{}]", "{}"], ids=["paged", "flat"])
def test_reads_all_records_from_file_exceeding_variant_size_limit(
    spark, tmp_path, page
):
    records = (
        json.dumps(game_record(game_id, notes="n" * 100_000)) for game_id in range(1500)
    )
    body = f"[{','.join(map(page.format, records))}]"
    games_df = extract_game_records(
        read_folder(spark, write_files(tmp_path, {"A_games.json": body}))
    )
    assert len(body) > 150e6
    assert_same_rows(
        games_df.select("game_id"), [(game_id,) for game_id in range(1500)]
    )


def test_single_oversized_value_raises(spark, tmp_path):
    folder = write_files(
        tmp_path, {"A_games.json": [game_record(1, notes="n" * 21_000_000)]}
    )
    with pytest.raises(SparkRuntimeException, match="A_games.json is valid JSON"):
        extract_game_records(read_folder(spark, folder)).collect()


def test_query_accepts_duplicate_json_keys_and_preserves_session_config(spark, feed_of):
    session = spark.newSession()
    session.conf.unset(DUPLICATE_KEYS_SETTING)
    feed = feed_of(landing_files=[landing_file("A_games.json", '[{"id": 1, "id": 2}]')])
    assert_same_rows(landed_games(session, feed.folder).select("game_id"), [(2,)])
    assert session.conf.get(DUPLICATE_KEYS_SETTING, None) is None
