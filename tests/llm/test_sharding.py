"""Tests for shard balance, ordering and determinism."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from courtledger.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def rows():
    """Return duplicate pairs plus one hot text that accounts for a third of all rows."""
    rng = Random(1)
    texts = [f"{i} " + "é" * rng.randrange(40) for i in range(4000)] * 2
    return list(enumerate(texts + ["a hot text of middling length"] * 4000))


def assert_balanced(assignments, num_shards, tolerance):
    shard_sizes, row_counts = Counter(), Counter()
    for row in sorted(assignments, key=lambda row: row.slot):
        assert row.slot == row_counts[row.shard]
        shard_sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    expected_sizes = dict.fromkeys(range(num_shards), shard_sizes.total() / num_shards)
    assert dict(shard_sizes) == pytest.approx(expected_sizes, rel=tolerance)


def test_shards_are_balanced_and_deterministic_and_split_only_the_hot_key(spark, rows):
    docs_df = documents(spark, rows)
    assignments = assign_shards(docs_df, 7, tolerance=0.02).collect()
    assert_balanced(assignments, 7, 0.02)
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 4000]
        for doc_id in range(4000)
    )
    assert_same_rows(
        assign_shards(docs_df.repartition(3), 7, tolerance=0.02), assignments
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark, rows):
    docs_df = documents(spark, rows[:2000] + [rows[0]] * 3000)
    assert_balanced(assign_shards(docs_df, 4, tolerance=0.05).collect(), 4, 0.05)


def test_written_shards_contain_all_rows_in_key_order(spark, rows, tmp_path):
    docs_df = documents(spark, [*rows[:300], (300, None)])
    write_shards(docs_df, f"{tmp_path}/shards", 3, key=col("text"))
    written_df = spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot")
    assert (
        written_df.select("document.*").collect() == docs_df.orderBy("text").collect()
    )
