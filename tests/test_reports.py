"""Test pruned and approximate reports against brute-force results or their error bounds."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from courtledger.reports import sketches
from courtledger.reports.pairs import _replicate_across_blocks
from courtledger.reports.queries import approx_distinct_players, teammate_pairs
from courtledger.statements import render_sql
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    arrow_to_tuples,
)
from tests.feeds import stat_line
from tests.statements import get_query_sql


def test_top_pairs_are_exact_when_top_scorers_rarely_share_games(spark, feed_of):
    rng = Random(1)
    point_generators = {
        "usual": lambda: rng.randrange(30),
        "spiky": lambda: rng.choice([0, 1, 2, 500]),
        "negative": lambda: rng.randrange(-20, 5),
        "tied": lambda: 0,
    }
    lines = [
        stat_line(
            team_id * 100 + game_idx,
            team_id,
            "Ann",
            generate_points(),
            player_id=player_id,
        )
        for team_id, generate_points in enumerate(list(point_generators.values()) * 5)
        for game_idx in range(12)
        for player_id in rng.sample(range(25), rng.choice([1, 2, 9]))
    ]
    solo_lines = [
        stat_line(-player_id, 0, "Bo", 10_000, player_id=player_id)
        for player_id in range(50, 60)
    ]
    folder = feed_of(player_stats=lines + solo_lines).folder
    assert_matches_sql(
        teammate_pairs(spark, folder), get_query_sql("teammate_pairs"), folder
    )


def test_skewed_game_pairs_are_pruned_despite_high_solo_scores(spark, feed_of):
    skewed_lines = [
        stat_line(0, 1, "Ann", player_id % 7, player_id=player_id)
        for player_id in range(1, 5001)
    ]
    solo_lines = [
        stat_line(player_id, 1, "Ann", 100, player_id=player_id)
        for player_id in range(1, 5001)
    ]
    pairs = teammate_pairs(
        spark, feed_of(player_stats=skewed_lines + solo_lines).folder
    )
    assert_same_rows(
        pairs.select("place", "player_a", "player_b", "combined_pts"),
        [(1, 6, 13, 12), (2, 6, 20, 12), (3, 6, 27, 12)],
    )
    assert spark.read.parquet(*pairs.inputFiles()).count() < 10


def test_unprunable_skewed_game_pairs_are_spread_across_partitions(spark, feed_of):
    skewed_lines = [
        stat_line(0, 1, "Ann", player_id % 7, player_id=player_id)
        for player_id in range(600)
    ]
    pair_lines = [
        stat_line(1 + player_id // 2, 1, "Ann", -50, player_id=player_id)
        for player_id in range(600)
    ]
    folder = feed_of(player_stats=skewed_lines + pair_lines).folder
    pairs = teammate_pairs(spark, folder)
    assert_matches_sql(pairs, get_query_sql("teammate_pairs"), folder)

    candidates = spark.read.parquet(*pairs.inputFiles()).filter("game_id = 0")
    anchors, _ = _replicate_across_blocks(candidates)
    partition_sizes = [
        row["count"] for row in anchors.groupBy(spark_partition_id()).count().collect()
    ]
    assert candidates.count() == 600 and max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("feed", ["sample", "messy"])
def test_approx_distinct_counts_are_within_five_percent(request, spark, feed):
    folder = request.getfixturevalue(feed).folder
    exact = {
        row[:2]: row[2:]
        for row in arrow_to_tuples(run_sql(render_sql("exact_coverage"), folder))
    }
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_players(spark, folder).collect()
    }
    assert estimates.keys() == exact.keys()
    for period, (deliveries, *distinct_counts) in exact.items():
        assert estimates[period][0] == deliveries
        assert estimates[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sketches_from_separate_loads_are_mergeable(messy):
    stats = messy.stats()
    first_load, second_load = (
        stats.filter((col("stat_id") < 300) == flag) for flag in (True, False)
    )
    merged = sketches.build_monthly_sketches(first_load).union(
        sketches.build_monthly_sketches(second_load)
    )
    single_pass = sketches.build_monthly_sketches(stats)
    assert_same_rows(
        sketches.estimate_coverage(merged), sketches.estimate_coverage(single_pass)
    )


def test_frequent_leaders_meet_error_bounds_beyond_sketch_capacity(spark):
    lead_counts = Counter(
        {"star": 30_000, **{f"regular {count}": count for count in range(20, 200, 4)}}
    )
    lead_counts.update(f"guest {number}" for number in range(70_000))
    names = [*lead_counts.elements(), *[""] * 500]
    Random(2).shuffle(names)
    lines = spark.createDataFrame(
        enumerate(names), "match_id bigint, player string"
    ).withColumns(
        {"team_id": lit(1), "pts": lit(0)}
        | dict.fromkeys(["reb", "ast", "blk"], lit(None).cast("int"))
    )
    total = lead_counts.total()
    estimates = sketches.estimate_frequent_leaders(lines).collect()
    heavy_hitters = {
        name for name, count in lead_counts.items() if count > total / 1000
    }
    assert heavy_hitters <= {row.player for row in estimates}
    for row in estimates:
        assert row.all_leads == total
        assert (
            abs(row.leads - lead_counts[row.player])
            <= total / 2000
            <= lead_counts[row.player]
        )
