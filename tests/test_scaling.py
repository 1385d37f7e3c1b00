"""Test scans and shuffles in the physical plans, and how the plans adapt to data skew."""

import re

import pytest

from courtledger import filesystem, workspace
from courtledger.catalog import QUERIES
from courtledger.operators.groups import join_back
from courtledger.plans.targets import filter_to_targets, create_target_list
from tests.comparing import assert_matches_sql, physical_plan
from tests.feeds import TEAM_NAMES, game, stat_line, target_rows
from tests.statements import get_query_sql


@pytest.fixture
def large_cluster(spark):
    """Return a session with auto-broadcast disabled and 4 KB partition and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


@pytest.fixture(scope="module")
def one_huge_game(feed_of):
    """Build a feed skewed toward one game and return its folder.

    A third of the stat lines duplicate one record; another third are other players in that game.
    """
    normal_lines = [stat_line(i // 10, 1, f"P{i % 10}", i % 31) for i in range(2000)]
    skewed_lines = [stat_line(0, 1, f"Extra {i}", i % 40, i % 3) for i in range(2000)]
    return feed_of(
        target_teams=target_rows(TEAM_NAMES[1]),
        games=map(game, range(200)),
        player_stats=normal_lines + skewed_lines + skewed_lines[:1] * 2000,
    ).folder


@pytest.mark.parametrize(
    "name", ["stat_dedup", "window_max", "tied_leaders", "box_stats"]
)
def test_per_game_queries_shuffle_once(spark, sample, name):
    plan = physical_plan(QUERIES[name](spark, sample.folder))
    assert plan.count("Exchange hashpartitioning") == 1


def test_match_results_scan_each_table_once_with_column_pruning(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(QUERIES["match_box"](session, sample.folder))
    scans = re.findall(r"ReadSchema: (.*)", plan)
    assert sum("home_team_score" in scan for scan in scans) == 1
    assert sum("pts" in scan for scan in scans) == 1
    assert not re.search(
        "abbreviation|position|time_played|game_date|status|fga", " ".join(scans)
    )


@pytest.mark.parametrize("names", [[], list(TEAM_NAMES.values())])
def test_small_target_list_filters_without_shuffle(spark, sample, names):
    filtered = filter_to_targets(sample.stats(), create_target_list(spark, names))
    assert "hashpartitioning" not in physical_plan(filtered)


@pytest.mark.parametrize(
    "name", ["window_max", "tied_leaders", "match_box", "match_box_asis"]
)
def test_skewed_game_is_partially_deduplicated_before_shuffle(
    large_cluster, one_huge_game, name
):
    result = QUERIES[name](large_cluster, one_huge_game)
    plan = physical_plan(result)
    assert re.search(r"WindowGroupLimit \[match_id.*player.*Partial", plan)
    assert "REPARTITION" not in plan and "Broadcast" not in plan
    assert_matches_sql(result, get_query_sql(name), one_huge_game)


def test_join_back_uses_skew_join_for_hot_key(large_cluster):
    df = large_cluster.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1000) AS key"
    )
    joined = join_back(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in physical_plan(joined)


def test_intermediate_data_is_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        shared_folder in file for file in workspace.spool(spark.range(5)).inputFiles()
    )
    assert workspace.materialize(spark.range(5)).count() == 5
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_short_lived_spools_deletes_only_files_created_in_scope(spark):
    outer_spool = workspace.spool(spark.range(5))
    with workspace.short_lived_spools():
        files = workspace.spool(outer_spool).inputFiles()
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert outer_spool.count() == 5


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
