"""Tests for sequence packing under token, segment and loss-token limits. Chat turns are synthetic."""

import tracemalloc
from dataclasses import replace
from itertools import groupby
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courtledger.llm import packing, tokenizing
from courtledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
)
from courtledger.llm.queries import load_training_vocabulary
from courtledger.workspace import spool
from tests.comparing import physical_plan
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_training_vocabulary()


def validate_and_group_sequences(segments, limits):
    """Group segments by sequence, asserting that each sequence is contiguous and within the limits."""
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, n_tokens = np.cumsum([0, *(segment.length for segment in sequence)])
        assert [segment.offset for segment in sequence] == offsets
        assert n_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


def test_per_word_encoding_matches_whole_text_encoding(vocabulary):
    rng = Random(1)
    fragments = [
        *"abAΣİ'sé1.!  \n\t\x0b\x1c\x85 ́\0李\U0001f3c0",
        "<|endoftext|>",
        "'ll",
        "J\u030c",
    ]
    texts = pa.array(["".join(rng.choices(fragments, k=i % 50)) for i in range(3000)])
    expected = replace(vocabulary, by_word=False).encoder()(texts)
    assert all(map(np.array_equal, vocabulary.encoder()(texts), expected))


def test_documents_fill_sequences_across_pools_without_a_shuffle(spark, vocabulary):
    rng = Random(2)
    limits = SequenceLimits(tokens=256, segments=32, loss_tokens=256)
    texts = [
        generate_text(seed, int(rng.lognormvariate(2.5, 1.2))) for seed in range(5000)
    ]
    segments_df = pack_documents(
        documents(spark, enumerate(texts)).coalesce(1), vocabulary, limits
    )
    rows = segments_df.collect()
    n_tokens = sum(row.length for row in rows)
    assert n_tokens == sum(row.example_tokens for row in rows if row.start == 0)
    assert n_tokens > 0.99 * limits.tokens * len(
        validate_and_group_sequences(rows, limits)
    )
    assert "Exchange" not in physical_plan(segments_df)


def test_documents_too_long_to_pack_together_are_split_to_fill_gaps(spark, vocabulary):
    docs_df = documents(spark, enumerate(["the " * 59] * 50))
    limits = SequenceLimits(100, 8, 100)
    for max_gap, expected_count in ((0.02, 30), (1, 50)):
        rows = pack_documents(
            docs_df.repartition(8), vocabulary, limits, max_gap
        ).collect()
        assert len(validate_and_group_sequences(rows, limits)) == expected_count


def test_conversations_round_trip_with_all_limits_enforced(spark, vocabulary):
    rng = Random(3)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            generate_text((conv_id, turn), n_words),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 4))
        for n_words in rng.choices([0, 1, 2, 12, 40])
    ]
    turns_df = spark.createDataFrame(
        turns[::-1], "conv_id long, turn int, role string, text string"
    )
    segments_df = spool(pack_conversations(turns_df, vocabulary, limits))
    rows = segments_df.collect()

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    actual = []
    for conv_id, _, role, text in turns:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, vocabulary.end_id]
        expected += [(conv_id, token, role == "assistant") for token in ids]
    for row in sorted(rows):
        ids = np.frombuffer(row.token_ids, "<u4")
        actual += [
            (row.conv_id, *token) for token in zip(ids, row.loss_mask, strict=True)
        ]
        assert row.loss_tokens == sum(row.loss_mask)
    assert actual == expected

    sequences = validate_and_group_sequences(rows, limits)
    assert max(map(len, sequences)) == limits.segments
    assert (
        max(sum(segment.loss_tokens for segment in segments) for segments in sequences)
        == 64
    )
    assembled = sorted(assemble_sequences(segments_df, limits.tokens).collect())
    assert [row.token_ids for row in assembled] == [
        b"".join(segment.token_ids for segment in segments).ljust(512, b"\0")
        for segments in sequences
    ]


def test_tokenizer_is_cached_per_worker(vocabulary, monkeypatch):
    first = vocabulary.encoder()(pa.array(["one task"]))
    monkeypatch.setattr(tokenizing, "Tokenizer", None)
    second = replace(vocabulary).encoder()(pa.array(["one task"]))
    assert all(map(np.array_equal, first, second))


def test_encodes_large_batch_with_bounded_memory(vocabulary, monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: Mock(partitionId=lambda: 0))
    text = "a short turn of a chat " * 20
    row = {"example": 1, "section": 0, "parts": [{"text": text, "bears_loss": True}]}
    batch = pa.RecordBatch.from_pylist([{**row, "size": len(text)}] * 10_000)
    tracemalloc.start()
    try:
        n_segments = sum(
            map(len, packing._pack_batches(vocabulary, SequenceLimits(), 1, [batch]))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_segments == len(batch) and peak_bytes < 40 * 2**20
