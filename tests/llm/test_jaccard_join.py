"""Check the blocked matrix product in the Jaccard join against brute-force pairwise comparison."""

from dataclasses import replace

import pytest

from courtledger.llm import jaccard_join
from courtledger.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_random_words, generate_text

# Use blocks of about eight rows so that every group spans many tiles.
SMALL_BLOCK_CONFIG = SimilarityConfig(words=3, percent=80, block_entries=4096)


@pytest.fixture(scope="module")
def texts():
    """Return star and chain clusters, prefixes at the threshold, and texts sharing only boilerplate."""
    star_texts = [
        replace_random_words(generate_text(n % 3, 90), n % 6, n) for n in range(120)
    ]
    chain_texts = [generate_text("chain", 60)]
    for step in range(25):
        chain_texts.append(replace_random_words(chain_texts[-1], 2, step))
    words = generate_text("cut", 127).split()
    prefixes = [" ".join(words[:length]) for length in (127, 102, 82, 65, 6, 7, 2, 1)]
    boilerplate_texts = [
        f"{generate_text('frame', 80)} {generate_text(('own', n), 4 + n)}"
        for n in range(30)
    ]
    return star_texts + chain_texts[::-1] + prefixes + boilerplate_texts


def test_groups_match_brute_force_connected_components(spark, texts):
    shingle_sets = [brute_force.build_shingles(text, 3) for text in texts]
    actual_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), SMALL_BLOCK_CONFIG
    ).drop("text_hash")
    assert_same_rows(
        actual_df,
        [
            (
                doc_id,
                len(shingle_sets[doc_id]),
                min(group),
                len(group),
                doc_id == min(group),
            )
            for doc_id, group in enumerate(
                brute_force.find_connected_components(shingle_sets, 80)
            )
        ],
    )


@pytest.mark.parametrize(
    "similarity",
    [SMALL_BLOCK_CONFIG, replace(SMALL_BLOCK_CONFIG, fan_out=4)],
    ids=["direct", "relayed"],
)
def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, texts, similarity):
    edges_df, members_df = jaccard_join.jaccard_join(
        documents(spark, enumerate(texts)), similarity
    )
    shingles_by_id = {
        row.set_id: brute_force.build_shingles(texts[row.doc_id], 3)
        for row in members_df.collect()
    }
    ids, sets = zip(*sorted(shingles_by_id.items()))
    assert len(set(sets)) == len(sets)
    overlaps = {
        (a, b): len(sets[a] & sets[b])
        for a, b in brute_force.find_similar_pairs(sets, 80)
    }
    assert_same_rows(
        [(*sorted(edge[:2]), *edge[2:]) for edge in edges_df.collect()],
        [
            (ids[a], ids[b], overlap, overlap / len(sets[a] | sets[b]))
            for (a, b), overlap in overlaps.items()
        ],
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_with_texts = jaccard_join._with_texts

    def spy_with_texts(tiles_df, sets_df):
        row_counts.append(tiles_df.count())
        return original_with_texts(tiles_df, sets_df)

    monkeypatch.setattr(jaccard_join, "_with_texts", spy_with_texts)
    near_duplicates = [
        (doc_id, replace_random_words(generate_text("original", 200), 1, doc_id))
        for doc_id in range(800)
    ]
    actual_df = find_near_duplicate_groups(
        documents(spark, near_duplicates), SMALL_BLOCK_CONFIG
    )
    assert_same_rows(
        actual_df.select("component_id", "component_size").distinct(), [(0, 800)]
    )
    assert sum(row_counts) < 1.5 * len(near_duplicates)
