"""Test every query on nulls, empty and huge texts, duplicate rows, column name collisions and empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtledger.llm import queries
from tests.comparing import assert_same_rows
from tests.concurrently import submit_selected_checks
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS, generate_text

IDS, TEXTS = zip(*[row[:2] for row in EDGE_CASE_DOCUMENTS])


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def with_doc_ids(values):
    return [(doc_id, *value) for doc_id, value in zip(IDS, values, strict=True)]


def check_benchmark_contamination(rows):
    expected = [
        (
            n_words,
            len(matched),
            len(items),
            digest(items),
            bool(matched) and 20 * len(matched) >= n_words,
        )
        for n_words, matched, items in brute_force.contamination(TEXTS, EDGE_CASE_ITEMS)
    ]
    assert_same_rows(rows, with_doc_ids(expected))


def check_deduplicated_texts(rows):
    duplicates = {(14, generate_text("repeated")), (None, generate_text("repeated"))}
    expected = ["" if row in duplicates else row[1] or "" for row in zip(IDS, TEXTS)]
    # A run of one character or word consists of duplicate chunks, so only its ends are retained.
    expected[IDS.index(10)], expected[IDS.index(11)] = "x" * 104, "again " * 13
    assert_same_rows([row[:2] for row in rows], zip(IDS, expected))


def check_packed_documents(rows):
    tokenizer = Tokenizer.from_str(queries.load_training_vocabulary().definition)
    unmatched = [row[:5] for row in rows]
    for doc_id, text in zip(IDS, TEXTS):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        while start < len(ids):
            lengths = {
                segment[2] for segment in unmatched if segment[:2] == (doc_id, start)
            }
            candidates = {
                (doc_id, start, n, zlib.crc32(ids[start : start + n]), len(ids))
                for n in lengths
            }
            unmatched.remove(segment := min(candidates.intersection(unmatched)))
            start += segment[2]
        assert start == len(ids)
    assert not unmatched and max(row.offset + row.length for row in rows) == 4096


def check_packed_conversations(rows):
    segments = [
        (row.conv_id, row.section < 0, row.length, row.loss_tokens) for row in rows
    ]
    assert_same_rows(
        [segment for segment in segments if segment[0] != 2],
        [(1, False, 9, 5), (1, True, 3, 3), (None, True, 1, 1)],
    )
    long_conv_rows = [row for row in rows if row.conv_id == 2]
    assert (
        sum(row.length for row in long_conv_rows)
        == long_conv_rows[0].example_tokens
        > 20_000
    )


def check_document_secrets(rows):
    expected = []
    for spans in (
        brute_force.find_base_secrets(text, whole_match=True) for text in TEXTS
    ):
        kind_counts, formatted_spans = Counter(span[0] for span in spans), [
            ":".join(map(str, s)) for s in spans
        ]
        counts = [kind_counts[kind] for kind in ("assign", "access", "hex")]
        expected.append((*counts, digest(formatted_spans), ",".join(formatted_spans)))
    assert_same_rows([row[:6] for row in rows], with_doc_ids(expected))


def check_similar_documents(rows):
    shingle_sets = [brute_force.build_shingles(text, 3) for text in TEXTS]
    expected = [
        (len(shingles), min({IDS[i] for i in group} - {None}, default=None), len(group))
        for shingles, group in zip(
            shingle_sets, brute_force.find_connected_components(shingle_sets, 90)
        )
    ]
    assert_same_rows(rows, with_doc_ids(expected))


def check_page_texts(rows):
    expected = [
        (1, ""),
        (2, ""),
        (None, "Kept"),
        (4, " ".join(generate_text("long", 200_000).split())),
    ]
    expected += [(5, "deep down"), *[(3, "Said four times over")] * 4]
    assert_same_rows([(row.page_id, row.text) for row in rows], expected)
    assert all(row.n_chars == len(row.text) for row in rows)


def check_document_scores(rows):
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in IDS
    ]
    training_texts = [
        text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out
    ]
    scores = brute_force.unigram_scores(training_texts, TEXTS)
    expected = [(is_held_out, *score) for is_held_out, score in zip(held_out, scores)]
    assert_same_rows([row[:6] for row in rows], with_doc_ids(expected))
    assert all(-np.inf < row.score < 0 for row in rows)


def check_document_shards(rows):
    encoded_texts = [(text or "").encode() for text in TEXTS]
    expected = [(len(text) + 1, zlib.crc32(text), "bytes") for text in encoded_texts]
    assert_same_rows([row[:4] for row in rows], with_doc_ids(expected))
    for shard, size in Counter(row.shard for row in rows).items():
        assert 0 <= shard < 16
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def check_quality_verdicts(rows):
    expected = [
        (*counts, not counts[-1]) for counts in map(brute_force.quality_counts, TEXTS)
    ]
    assert_same_rows([row[:8] for row in rows], with_doc_ids(expected))


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in vars().items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def corpus_checks(request, spark, odd_corpus, null_corpus, empty_corpus):
    def run_check(name: str) -> None:
        query = getattr(queries, name)
        edge_case_df, empty_df = (
            query(spark.newSession(), corpus_dir)
            for corpus_dir in (odd_corpus, empty_corpus)
        )
        CHECKS[name](edge_case_df.collect())
        assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
        assert len(query(spark.newSession(), null_corpus).collect()) == 1

    yield from submit_selected_checks(request, run_check)


@pytest.mark.parametrize("name", CHECKS)
def test_query_handles_edge_case_rows_and_empty_tables(request, corpus_checks, name):
    corpus_checks[request.node].result()
