"""End-to-end CLI tests, from a folder of paginated files to the dashboard."""

import pytest
from pyspark.errors import AnalysisException

from courtledger.catalog import QUERIES
from courtledger.cli import main
from courtledger.jobs.upkeep import ResultStore
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.feeds import TEAM_NAMES, game_record, stat_record, write_files
from tests.statements import get_query_sql

GAME_FILE = {"games/Owls_games.json": [[game_record(1)]]}
STAT_PAGES = [[stat_record(1, 1, "Ann", 31)], [stat_record(1, 1, "Bo", 9)]]
STAT_FILE = {"stats/Owls_stats.json": STAT_PAGES}
EXPECTED_ROW = (1, 1, TEAM_NAMES[1], 100, 40, None, None, None, "Ann", None, None, None)
OWLS_ARGS = ["--team", TEAM_NAMES[1]]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_watch_ingests_new_files_on_each_run(spark, tmp_path):
    for files in (STAT_FILE, GAME_FILE):
        main(
            [
                "watch",
                write_files(tmp_path / "landing", files),
                f"{tmp_path}/store",
                *OWLS_ARGS,
            ]
        )
    assert_same_rows(ResultStore(spark, f"{tmp_path}/store").read(), [EXPECTED_ROW])


def test_watch_reingests_overwritten_file_and_quarantines_empty_file(spark, tmp_path):
    corrected = {
        "games/Owls_games.json": [[game_record(1, score=(99, 90))]],
        "_E_stats.json": "",
    }
    for files in (STAT_FILE | GAME_FILE, corrected, {}):
        main(
            [
                "watch",
                write_files(tmp_path / "landing", files),
                f"{tmp_path}/store",
                *OWLS_ARGS,
            ]
        )
    assert_same_rows(
        ResultStore(spark, f"{tmp_path}/store").read().select("game_points"), [(99,)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/store/quarantine")
    assert_same_rows(
        quarantine_df.select("file_path", "reason"), [("_E_stats.json", "malformed")]
    )


def test_query_saves_result_and_rejects_existing_output_path(spark, messy, tmp_path):
    output_path = str(tmp_path / "saved")
    command = ["query", "team_lookup", messy.folder, "--save", output_path]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert_matches_sql(
        spark.read.parquet(output_path), get_query_sql("team_lookup"), messy.folder
    )


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "match_box", "feed", "--season", "2023"])
    assert "match_box does not take: season" in capsys.readouterr().err


def test_strict_mode_exits_and_reports_invalid_file(spark, tmp_path, capsys):
    # The truncated body is synthetic test data.
    folder = write_files(tmp_path / "landing", {"cut.json": "[[1"})
    with pytest.raises(SystemExit, match="1"):
        main(["flatten", folder, f"{tmp_path}/flat", "--strict"])
    assert "cut.json" in capsys.readouterr().err
