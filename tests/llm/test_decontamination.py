"""Tests for Wu-Manber search, checked against a brute-force n-gram scan."""

from random import Random

import pytest

from courtledger.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("part_bytes", [10**6, 400], ids=["whole", "in parts"])
def test_finds_all_matches_with_small_vocabulary(spark, part_bytes):
    rng = Random(1)

    def generate_words(count):
        return "".join(rng.choice(["a ", "B, ", "b-", "é\n"]) for _ in range(count))

    items = [(item_id, generate_words(4 + item_id % 17)) for item_id in range(30)] + [
        (30, "z"),
        (31, "y z"),
    ]
    texts = [
        generate_words(300) + rng.choice(items)[1] + " " + generate_words(n % 9)
        for n in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, part_bytes=part_bytes)
    assert [
        (
            row.n_words,
            [position for span in row.hit_spans for position in range(*span)],
            row.item_ids,
        )
        for row in sorted(result.collect())
    ] == brute_force.contamination(texts, items)


def test_drops_documents_at_five_percent_overlap_and_ignores_cross_document_ngrams(
    spark,
):
    words = generate_text("item", 13).split()
    item = " ".join(words)
    texts = [f"{generate_text(0, 247)} {item}", f"{generate_text(1, 248)} {item}"]
    texts += [" ".join(words[:6]), " ".join(words[6:])]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id"), [(1,), (2,), (3,)]
    )
    assert "Exchange" not in physical_plan(find_contamination(docs, benchmark))
