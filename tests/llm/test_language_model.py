"""Check the suffix tree model against brute-force counts on a Markov source of known order."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from courtledger.llm import arrays
from courtledger.llm.context_tree import (
    BucketCounts,
    NodeSymbolPairs,
    find_frequent_contexts,
    build_token_stream,
)
from courtledger.llm.language_model import (
    TreeGrowthConfig,
    fit_suffix_tree,
    score_texts,
)
from courtledger.llm.sieve import BloomFilter
from courtledger.workspace import get_shared_folder
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.workload import workload

WORDS = ["a", "b", "c", "d", "x", "y"]


def generate_source_text(rng):
    """Generate text where "x" follows "a b", "y" follows "c b", and no other context is predictive."""
    words = []
    while rng.random() > 0.02:
        forced_word = {("a", "b"): "x", ("c", "b"): "y"}.get(tuple(words[-2:]))
        words.append(forced_word or rng.choice([*WORDS, f"rare{rng.randrange(2000)}"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    return [generate_source_text(rng) for _ in range(600)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_suffix_tree(
        documents(spark, enumerate(training)), TreeGrowthConfig(min_count=20)
    )


@pytest.fixture(scope="module")
def weights(model):
    """Map each context in the tree (oldest word first) to its weight."""
    tree = model.tree
    word_by_token = dict(
        zip(build_token_stream(pa.array([" ".join(WORDS)]))[0].tolist(), [*WORDS, None])
    )
    contexts = [()]
    for parent, oldest in zip(tree.parents[1:], tree.oldest[1:]):
        contexts.append(
            (word_by_token[int(tree.frequent[oldest - 1])], *contexts[parent])
        )
    return dict(zip(contexts, tree.weights))


def token_contexts(text):
    """Yield each token with its contexts, ordered from empty to longest."""
    tokens = [None, *brute_force.tokens_of(text)]
    for end in range(1, len(tokens)):
        yield tokens[end], [
            tuple(tokens[end - depth : end]) for depth in range(min(end, 3) + 1)
        ]


def test_retains_predictive_contexts_and_prunes_longer_ones(weights):
    assert weights["a", "b"] > 0.8 and weights["c", "b"] > 0.8
    depth_3_weights = [
        weight for context, weight in weights.items() if len(context) == 3
    ]
    assert len(depth_3_weights) > 100 and sum(
        weight > 0 for weight in depth_3_weights
    ) < 0.05 * len(depth_3_weights)


def test_scores_match_smoothed_counts_of_retained_contexts(
    spark, training, model, weights
):
    next_token_counts = defaultdict(Counter)
    for text in training:
        for token, contexts in token_contexts(text):
            for context in contexts:
                next_token_counts[context][token] += 1
    assert weights.keys() == {
        context for context, counts in next_token_counts.items() if counts.total() >= 20
    }

    def compute_expected_score(text):
        log_prob = 0
        unigram_counts = next_token_counts[()]
        for token, contexts in token_contexts(text):
            prob = (unigram_counts[token] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
            for context in filter(weights.get, contexts):
                context_prob = (
                    next_token_counts[context][token]
                    / next_token_counts[context].total()
                )
                prob += weights[context] * (context_prob - prob)
            log_prob += math.log10(prob)
        return log_prob

    texts = (
        training[:20]
        + [generate_source_text(Random(seed)) for seed in range(100, 140)]
        + ["A new B"]
    )
    # A chunk size this small splits the work across several replicas of each bucket.
    actual = sorted(
        score_texts(documents(spark, enumerate(texts)), model, chunk_bytes=50).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(compute_expected_score, texts)), rel=1e-6
    )


def test_counts_contexts_and_next_tokens_without_sorting(monkeypatch, training, model):
    monkeypatch.delattr(arrays, "distinct")
    tokens = build_token_stream(pa.array(training))[0]
    ((_, words, counts),) = find_frequent_contexts(tokens, 20, max_depth=1)
    expected_counts = {
        word: count for word, count in Counter(tokens.tolist()).items() if count >= 20
    }
    assert dict(zip(words.tolist(), counts.tolist())) == expected_counts

    symbols = model.tree.symbols(tokens)
    pairs = NodeSymbolPairs(symbols, model.tree.walk(symbols))
    positions, contexts, counts = BucketCounts(
        model.tree, pairs, np.ones(len(tokens))
    ).at_depth(1)
    transitions = list(zip(contexts.tolist(), symbols[positions].tolist()))
    assert counts.tolist() == list(map(Counter(transitions).get, transitions))


def test_two_level_shuffle_scores_match_direct_shuffle(spark, training, model):
    docs_df = documents(spark, enumerate(training))
    relayed_df = score_texts(
        docs_df,
        fit_suffix_tree(docs_df, TreeGrowthConfig(min_count=20, fan_out=4)),
        fan_out=4,
    )
    assert sorted(relayed_df.collect()) == sorted(score_texts(docs_df, model).collect())


@pytest.mark.parametrize(("share", "fan_out"), [(0.01, 4), (0.05, 8192), (2, 8192)])
def test_scores_are_independent_of_broadcast_size(
    spark, training, model, share, fan_out
):
    config = TreeGrowthConfig(min_count=20, trunk_share=share, fan_out=fan_out)
    distributed_model = fit_suffix_tree(documents(spark, enumerate(training)), config)
    assert len(distributed_model.tree.counts) < len(model.tree.counts) / 2

    texts = (
        training[:50]
        + [generate_source_text(Random(seed)) for seed in range(100, 140)]
        + ["A new B"]
    )
    docs_df = documents(spark, enumerate(texts))
    actual = sorted(score_texts(docs_df, distributed_model, fan_out=fan_out).collect())
    expected = sorted(score_texts(docs_df, model).collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-6
    )


def test_context_at_min_count_is_used_regardless_of_corpus_size(spark):
    texts = ["filler " * 10_000] * 100 + ["seldom said"] * TreeGrowthConfig.min_count
    model = fit_suffix_tree(documents(spark, enumerate(texts)))
    (row,) = score_texts(documents(spark, [(1, "seldom said")]), model).collect()
    assert row.n_in_context == 3 and row.score > -2


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_suffix_tree(documents(spark, []))
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_multi_pass_scores_match_single_pass(spark, training, model):
    docs_df = documents(spark, enumerate(training))
    multi_pass_model = fit_suffix_tree(
        docs_df, TreeGrowthConfig(min_count=20, pass_bytes=1000)
    )
    actual = sorted(score_texts(docs_df, multi_pass_model, pass_bytes=1000).collect())
    expected = sorted(score_texts(docs_df, model).collect())
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), rel=1e-9) for row in expected
    ]


@pytest.fixture(scope="module")
def recited(spark):
    """Return synthetic long-word texts and a model that covers them only in non-broadcast contexts."""
    rng = Random(2)
    texts = [" ".join(rng.randbytes(50).hex() for _ in range(1000)) for _ in range(40)]
    docs_df = documents(spark, enumerate(texts * 3))
    return texts, fit_suffix_tree(
        docs_df, TreeGrowthConfig(min_count=3, trunk_share=0.01)
    )


def test_scoring_shuffles_neither_texts_nor_model_and_persists_only_scores(
    spark, recited
):
    texts, model = recited
    text = " ".join(texts[:5])
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("courtledger-*"))
    with workload(spark) as metrics:
        (row,) = score_texts(documents(spark, [(1, text)]), model).collect()
    assert row.n_tokens == row.n_known == row.n_in_context == 5001
    assert 0 < metrics["shuffleWriteBytes"] < len(text)
    assert len(set(shared_dir.glob("courtledger-*")) - paths_before) == 1


def test_bloom_filter_rejects_most_unknown_contexts_without_changing_scores(
    spark, recited
):
    texts, model = recited
    assert (
        model.sieve.passes(np.random.default_rng(1).integers(2**32, size=10_000)).mean()
        < 0.1
    )
    docs_df = documents(
        spark, enumerate([*texts[:3], texts[3].replace("00", " "), "", None])
    )
    unfiltered_model = replace(
        model, sieve=BloomFilter(np.array([2**32 - 1], np.uint32))
    )
    actual, expected = (
        sorted(score_texts(docs_df, variant).collect())
        for variant in (model, unfiltered_model)
    )
    assert actual == expected
