"""The numpy steps that run inside tasks, each against its definition."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import arrays, incidence
from courtledger.llm.chunk_dedup import gear_hashes
from courtledger.llm.incidence import (
    IncidenceMatrix,
    find_component_roots,
    count_overlaps,
)
from courtledger.llm.packing import fill_bins
from courtledger.llm.suffix_array import count_pages_per_substring, build_suffix_array
from courtledger.llm.words import split_words
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, generate_text

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(st.none() | st.text("aaabAé\0 \n\U0001f3c0", max_size=60), max_size=8)
HASHES = st.lists(
    st.integers(0, 5) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@hypothesis_settings
@given(TEXTS)
def test_words_are_split_like_the_pattern_and_only_equal_ones_share_a_hash(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = list(map(brute_force.words_of, texts))
    spelled = [word.decode() for word in words.spelled().to_pylist()]
    assert spelled == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(spelled)) == len(set(hashes)) == len(set(zip(spelled, hashes)))


@hypothesis_settings
@given(st.binary(max_size=100))
def test_gear_hashes_are_those_of_the_rolling_loop(data):
    gear = arrays.mix64(np.arange(256)).tolist()
    state = 0
    states = []
    for byte in data:
        state = (2 * state + gear[byte]) % 2**32
        states.append(state)
    assert gear_hashes(data).tolist() == states


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_suffixes_are_sorted_and_equal_beginnings_are_adjacent(tokens, depth):
    suffixes, differs = build_suffix_array(np.array(tokens, np.uint64), depth)
    heads = [tokens[start : start + depth] for start in suffixes]
    assert heads == sorted(heads) and sorted(suffixes) == list(range(len(tokens)))
    assert differs.tolist() == [a != b for a, b in zip(heads, [None, *heads])]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 5) | st.integers(0, 2**64 - 1))
    )
)
def test_distinct_hashes_are_told_apart_and_ordered_down_to_their_last_bit(rows):
    parts, hashes = np.array(rows, np.uint64).reshape(-1, 2).T
    for within, keys in ((None, hashes.tolist()), (parts, rows)):
        examples, which = arrays.distinct(hashes, within)
        assert [keys[place] for place in examples] == sorted(set(keys))
        assert [keys[place] for place in examples[which]] == keys


@hypothesis_settings
@given(HASHES)
def test_equal_hashes_are_grouped_and_summed_and_no_others(values):
    hashes = np.array(values, np.uint64)
    counts = np.arange(len(values))
    examples, which = arrays.grouped(hashes)
    assert (
        len(examples) == len(set(values)) and hashes[examples][which].tolist() == values
    )
    assert arrays.sum_by_hash(hashes, counts).tolist() == [
        counts[hashes == one].sum() for one in hashes
    ]


@hypothesis_settings
@given(HASHES, HASHES)
def test_hashes_are_looked_up_as_in_a_dictionary(keys, others):
    known = {key: place + 0.5 for place, key in enumerate(sorted(set(keys)))}
    values_of = arrays.build_hash_lookup(
        np.array(list(known), np.uint64), np.array(list(known.values()))
    )
    found = values_of(np.array(keys + others, np.uint64))
    assert found.tolist() == [known.get(key, 0) for key in keys + others]


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 100_000)))
def test_values_are_dealt_to_their_parts_in_their_own_order(parts):
    dealt = arrays.scatter(
        np.arange(len(parts)), arrays.stable_sort_positions(np.array(parts, np.int64))
    )
    assert dealt.tolist() == sorted(range(len(parts)), key=parts.__getitem__)


@hypothesis_settings
@given(st.lists(st.integers(1, 3)), st.integers(1, 5))
def test_only_equal_trailing_windows_share_a_hash(tokens, width):
    hashes = arrays.trailing_hashes(
        arrays.mix64(np.array(tokens, np.uint64)), width
    ).tolist()
    windows = [tuple(tokens[: end + 1][-width:]) for end in range(len(tokens))]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_a_substring_counts_once_per_page():
    tokens = np.array([1, 2, 1, 2, 1, 2, 3, 1])
    pages = np.array([0, 0, 0, -1, 1, 1, -1, -1])
    starts, spread = count_pages_per_substring(tokens, pages, 2)
    found = {
        tuple(tokens[start : start + 2]): pages for start, pages in zip(starts, spread)
    }
    assert found == {(1, 2): 2, (2, 1): 1, (2, 3): 1}


def test_the_product_counts_shared_ngrams_in_sparse_and_in_dense_columns(monkeypatch):
    monkeypatch.setattr(incidence, "_PANEL_COLUMNS", 16)
    monkeypatch.setattr(incidence, "_PAIRS_AT_ONCE", 100)
    texts = [
        f"{replace_random_words(generate_text(0, 40), 2, n)} {generate_text(n // 2, 20)}"
        for n in range(150)
    ] + ["", "a b"]
    sets = [brute_force.build_shingles(text, 3) for text in texts]
    matrix = IncidenceMatrix.of(pa.array(texts), 3)
    product = count_overlaps(matrix.take(np.arange(100)), matrix)
    assert product.tolist() == [[len(a & b) for b in sets] for a in sets[:100]]


def test_components_of_a_shuffled_chain_have_its_lowest_node_as_root():
    chain = np.random.default_rng(1).permutation(np.arange(1, 500))
    assert find_component_roots(501, chain[1:], chain[:-1]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_the_dot_product_pairs_items_that_need_different_room():
    demands = np.array([(5, 1, 5), (5, 1, 5), (5, 1, 1), (5, 1, 1)]).T
    assert fill_bins(demands, np.array([10, 4, 6])) == [[0, 2], [1, 3]]
