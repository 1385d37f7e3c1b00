"""Data skew tests: no single task should receive all rows of a hot key."""

import pytest

from courtledger.llm import html_extraction
from courtledger.llm.dealing import partition_into_chunks
from courtledger.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text

HOT_KEY_ROWS = 3000


@pytest.fixture(scope="module")
def flooded(spark):
    unique_rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1, 50)]
    return documents(
        spark, [(0, generate_text("flood", 20))] * HOT_KEY_ROWS + unique_rows
    )


def test_hot_key_rows_are_distributed_across_chunks(flooded):
    chunks, num_chunks = partition_into_chunks(
        flooded.select("doc_id", "text"), chunk_bytes=10_000
    )
    sizes = [size for _, size in chunks.groupBy("chunk").count().collect()]
    assert sum(sizes) == flooded.count() and max(sizes) < 2 * sum(sizes) / num_chunks


def test_duplicates_split_across_chunks_form_one_component(flooded):
    components = find_near_duplicate_groups(
        flooded, SimilarityConfig(chunk_bytes=10_000)
    ).filter("is_first")
    expected = [(0, HOT_KEY_ROWS), *[(doc_id, 1) for doc_id in range(1, 50)]]
    assert_same_rows(components.select("component_id", "component_size"), expected)


def test_duplicate_pages_are_distributed_across_groups(spark, monkeypatch):
    original_extract = html_extraction._extract

    def extract_with_size_limit(thresholds, group, substrings):
        if len(group) > HOT_KEY_ROWS / 5:
            raise MemoryError(f"One task holds {len(group)} pages.")
        return original_extract(thresholds, group, substrings)

    monkeypatch.setattr(html_extraction, "_extract", extract_with_size_limit)
    # Synthetic test page.
    page = (
        1,
        "https://flood.test/",
        "<nav>Menu</nav><article><p>Said again</p></article>",
    )
    pages = spark.createDataFrame(
        [page] * HOT_KEY_ROWS, "page_id long, url string, html string"
    )
    result = html_extraction.extract_main_text(
        pages, html_extraction.RepetitionThresholds(group_bytes=50_000)
    )
    assert_same_rows(result.groupBy("text").count(), [("Said again", HOT_KEY_ROWS)])
