"""Round-trip tests for every sink, including reruns and recovery from interrupted writes."""

import csv
import json
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from courtledger import filesystem
from courtledger.cli import main
from courtledger.schemas import BIGINT, MATCH_RESULTS_SCHEMA, STRING, struct_of
from courtledger.sinks import keyed_table
from courtledger.sinks.database import (
    SETTINGS_PREFIX,
    DatabaseConfig,
    load_results,
    read_results,
)
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sinks.team_landing import write_landing
from tests.comparing import assert_same_rows, physical_plan
from tests.feeds import list_data_files

EDGE_CASE_NAMES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    'nul\0"',
    "line\nbreak",
    "carriage\rreturn\r",
    "both\r\n",
    "  padded ",
    " ",
    "#hash",
    "null",
    "李 é \U0001f3c0",
    "long" * 2000,
]
EDGE_CASE_ROWS = [
    (number, -(2**63), name, 2**63 - 1, None, 0, -1, 5, name, None, name, name)
    for number, name in enumerate(EDGE_CASE_NAMES)
] * 2
BLANK_ROW = (2**62, 1, "", None, None, None, None, None, "", None, "", "")


@pytest.fixture
def awkward(spark):
    return spark.createDataFrame([*EDGE_CASE_ROWS, BLANK_ROW], MATCH_RESULTS_SCHEMA)


def test_database_load_overwrites_previous_rows(spark, awkward, tmp_path):
    db_config = DatabaseConfig.embedded(spark, str(tmp_path / "database"))
    load_results(awkward.limit(3), db_config)
    load_results(awkward, db_config)
    assert_same_rows(read_results(spark, db_config), awkward)


def test_load_with_truncate_preserves_column_types(spark, tmp_path):
    db_config = DatabaseConfig.embedded(spark, str(tmp_path / "database"))
    results_df = spark.createDataFrame([(7, *BLANK_ROW[1:])], MATCH_RESULTS_SCHEMA)
    load_results(
        results_df,
        replace(db_config, options={"createTableColumnTypes": "match_id INT"}),
    )
    load_results(results_df, replace(db_config, options={"truncate": "true"}))
    loaded_df = read_results(spark, db_config)
    assert loaded_df.dtypes[0] == ("match_id", "int")
    assert_same_rows(loaded_df, results_df)


def test_database_config_reads_spark_conf_and_hides_password(spark):
    session = spark.newSession()
    assert DatabaseConfig.from_settings(session) is None
    # The URL and credentials are dummy test values.
    connection_settings = {"url": "jdbc:any:db", "user": "u", "password": "pw1"}
    settings = {**connection_settings, "table": "t", "batchsize": "5"}
    for key, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    db_config = DatabaseConfig.from_settings(session)
    expected = {"dbtable": settings.pop("table"), **settings}
    assert db_config.jdbc_options().items() >= expected.items()
    assert "pw1" not in repr(db_config)


def test_failed_load_preserves_existing_rows(spark, tmp_path, caplog):
    db_config = DatabaseConfig.embedded(spark, str(tmp_path / "database"))
    assert "embedded database" in caplog.text
    existing_df = spark.createDataFrame([(7, *BLANK_ROW[1:])], MATCH_RESULTS_SCHEMA)
    int_id_config = replace(
        db_config, options={"createTableColumnTypes": "match_id INT"}
    )
    load_results(existing_df, int_id_config)
    overflow_df = spark.createDataFrame([BLANK_ROW], MATCH_RESULTS_SCHEMA)
    # The first load fails in the insert tasks; the second fails while swapping in the new rows.
    for target_config in (
        int_id_config,
        replace(db_config, options={"truncate": "true"}),
    ):
        with pytest.raises(Py4JJavaError, match="outside the range"):
            load_results(overflow_df, target_config)
        assert_same_rows(read_results(spark, db_config), existing_df)

    load_results(overflow_df, db_config)
    assert_same_rows(read_results(spark, db_config), overflow_df)
    catalog_options = replace(db_config, table="SYS.SYSTABLES").jdbc_options()
    assert (
        spark.read.load(format="jdbc", **catalog_options)
        .filter("TABLETYPE = 'T'")
        .count()
        == 1
    )


def test_embedded_database_requires_local_path(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: path)
    with pytest.raises(ValueError, match="all executors reach"):
        DatabaseConfig.embedded(spark, "hdfs://cluster/out")


def test_write_landing_splits_large_teams_and_clears_stale_parts_on_rerun(
    spark, tmp_path
):
    def write_and_count_records(**counts_by_team):
        partition_keys = [("stats", int(team[1:])) for team in counts_by_team]
        rows = [
            (*key, json.dumps({"id": record_id}))
            for key, count in zip(partition_keys, counts_by_team.values())
            for record_id in range(count)
        ]
        key_schema = "endpoint string, team_id bigint"
        records_df = spark.createDataFrame(rows, f"{key_schema}, record string")
        write_landing(
            records_df,
            spark.createDataFrame(partition_keys, key_schema),
            str(tmp_path),
            20,
        )
        return {
            file.name: len(json.loads(file.read_text()))
            for file in tmp_path.glob("stats/*")
        }

    initial_counts = write_and_count_records(t1=50, t2=3, t3=4)
    part_counts = [
        initial_counts.pop(f"1{suffix}_stats.json") for suffix in ("", ".1", ".2")
    ]
    assert (
        sum(part_counts) == 50
        and all(part_counts)
        and initial_counts == {"2_stats.json": 3, "3_stats.json": 4}
    )
    rerun_counts = write_and_count_records(t1=5, t2=0)
    assert {name: count for name, count in rerun_counts.items() if count} == {
        "1_stats.json": 5,
        "3_stats.json": 4,
    }


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), struct_of(id=BIGINT, value=STRING), ["id"])
    rows = [(1, "a"), (1, "b"), (2, "c"), (11, "d"), (21, "e")]
    table.upsert(spark.createDataFrame(rows, table.schema))
    return table


def test_replace_preserves_existing_files_and_compaction_preserves_rows(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path)
    affected_keys = table.touch(
        spark.createDataFrame([(1,), (3,), (11,), (None,)], "id bigint")
    )
    table.replace(
        affected_keys, spark.createDataFrame([(1, "new"), (3, "added")], table.schema)
    )
    expected = [(1, "new"), (2, "c"), (3, "added"), (21, "e")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.lookup(affected_keys), [(1, "new"), (3, "added")])
    assert "In(id" in physical_plan(table.lookup(affected_keys))
    assert list_data_files(tmp_path) > files_before

    main(["compact", str(tmp_path)])
    assert_same_rows(table.read(), expected)
    assert "Join" not in physical_plan(table.read())


def test_merging_small_deltas_preserves_deletes(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MAX_DELTAS", 2)
    base_files = set(table.read().inputFiles())
    table.replace(table.touch(spark.range(1, 3)), table.read().limit(0))
    table.upsert(spark.createDataFrame([(2, "back")], table.schema))
    assert_same_rows(table.read(), [(2, "back"), (11, "d"), (21, "e")])
    assert len(set(table.read().inputFiles()) - base_files) == 1


def test_uncommitted_upsert_is_not_visible(spark, table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    rows_before = table.read().collect()
    update_df = spark.createDataFrame([(1, "new")], table.schema)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(filesystem, "write_note", interrupt_commit)
        table.upsert(update_df)
    assert_same_rows(table.read(), rows_before)
    table.upsert(update_df)
    assert_same_rows(table.read(), [(1, "new"), (2, "c"), (11, "d"), (21, "e")])


def test_publish_rejects_conflicting_concurrent_update(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), struct_of(id=BIGINT), ["id"])
    first, second = (
        table.prepare(table.touch(df), df) for df in map(spark.range, (1, 2))
    )
    assert table.is_new() and table.read().isEmpty()
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert_same_rows(table.read(), [(0,)])
