"""Relayed shuffles bound the number of messages per bucket without changing the results."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from courtledger.llm import exchange

CHUNKS = BUCKETS = 400
ROUTE = exchange.ShuffleRoute(
    BUCKETS, fan_out=50, keys=[np.int64], tallies=[np.int64], answers=[np.int64]
)


def keys_of(chunk):
    """Return two keys per bucket: one shared by all chunks, then one unique to this chunk."""
    shared_keys = np.arange(BUCKETS)
    return np.column_stack((shared_keys, shared_keys + (chunk + 1) * BUCKETS)).ravel()


@pytest.fixture(scope="module")
def sent(spark):
    tables = [
        ROUTE.send(chunk, keys % BUCKETS, keys, np.full(len(keys), chunk))
        for chunk, keys in enumerate(map(keys_of, range(CHUNKS)))
    ]
    return spark.createDataFrame(
        pa.concat_tables(tables).combine_chunks(), exchange.MESSAGE_SCHEMA
    )


def test_messages_per_bucket_equal_sqrt_of_chunk_count(sent):
    bucket_stats = (
        ROUTE.deliver(sent)
        .groupBy("bucket")
        .agg(count("*"), F.sum("entries"))
        .collect()
    )
    assert sent.count() == CHUNKS * 20
    assert [tuple(row[1:]) for row in bucket_stats] == [(20, 20 + CHUNKS)] * BUCKETS


def test_column_of_small_integers_and_hashes_round_trips():
    values = np.array([0, 2**16 - 2, 2**16 - 1, 2**16, 7, 2**64 - 1], np.uint64)
    messages = exchange.pack_messages(
        0, np.array([0, 0, 1, 1, 2, 2]), values, np.arange(6), values[::-1]
    )
    unpacked = exchange.unpack_messages(messages, np.uint64, np.int64, np.uint64)
    assert list(map(list, unpacked)) == [
        list(values),
        list(range(6)),
        list(values[::-1]),
    ]


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_packs_small_counts_in_two_bytes_and_preserves_large_counts(kind):
    large_counts = [np.iinfo(kind).min, -1, 2**16 - 1, 2**16, np.iinfo(kind).max]
    counts = np.array([1] * 1000 + large_counts, kind)
    messages = exchange.pack_messages(0, np.arange(len(counts)) // 400, counts)
    (unpacked,) = exchange.unpack_messages(messages, kind)
    assert unpacked.dtype == kind and unpacked.tolist() == counts.tolist()
    frames = filter(None, sum(messages["columns"].to_pylist(), []))
    assert (
        sum(map(zstandard.frame_content_size, frames))
        == 2 * len(unpacked) + len(large_counts) * unpacked.itemsize
    )


def test_each_entry_receives_the_response_for_its_key(sent):
    def sum_by_key(requests):
        keys, counts = exchange.unpack_messages(requests, np.int64, np.int64)
        key_indices = np.unique(keys, return_inverse=True)[1]
        return exchange.pack_responses(
            requests,
            np.bincount(key_indices, counts).astype(np.int64)[key_indices] + keys,
        )

    responses_df = (
        ROUTE.deliver(sent)
        .groupBy("bucket")
        .applyInArrow(sum_by_key, exchange.MESSAGE_SCHEMA)
    )
    responses = ROUTE.bring_back(sent, responses_df).toArrow()
    sorted_responses = responses.sort_by(
        [("chunk", "ascending"), ("bucket", "ascending")]
    )
    expected = [
        keys_of(n) + np.tile([sum(range(CHUNKS)), n], BUCKETS) for n in range(CHUNKS)
    ]
    assert np.array_equal(
        exchange.unpack_messages(sorted_responses, np.int64)[0],
        np.concatenate(expected),
    )
