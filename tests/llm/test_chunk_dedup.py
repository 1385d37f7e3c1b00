"""Tests for content-defined chunking and substring deduplication."""

from itertools import pairwise
from random import Random

import pytest

from courtledger.llm.chunk_dedup import deduplicate_substrings, split_chunks
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("separator", [" ", "李"], ids=["spaced", "unspaced"])
def test_chunks_cover_text_and_insertions_only_affect_nearby_chunks(spark, separator):
    text = "é李 " + separator.join(generate_text(1, 2000).split())
    texts = [text, f"new words {text[:5000]} more {text[5000:]}"]
    chunks = split_chunks(documents(spark, enumerate(texts)).coalesce(1)).collect()
    original, edited = (
        [chunk for chunk in chunks if chunk.doc_id == doc_id] for doc_id in (0, 1)
    )
    assert original[0].start == 0 and original[-1].end == len(text.encode())
    assert all(first.end == second.start for first, second in pairwise(original))
    assert all(text.encode()[chunk.start : chunk.end].decode() for chunk in original)
    missing_digests = {chunk.digest_low for chunk in original} - {
        chunk.digest_low for chunk in edited
    }
    assert len(missing_digests) <= 5 and len(original) > 150


def test_keeps_only_first_occurrence_of_passages_over_fifty_words(spark):
    passages = [generate_text(("shared", i), 51) for i in range(300)]
    texts = [
        f"{generate_text(i, 20 + i % 40)} é {passages[i % 300]} {generate_text((i, 1), 30)}"
        for i in range(600)
    ]
    texts += [
        generate_text("clean"),
        f"{generate_text('twice')} {generate_text('between')} {generate_text('twice')}",
    ]
    rows = sorted(deduplicate_substrings(documents(spark, enumerate(texts))).collect())

    assert [row.removed_bytes > 0 for row in rows] == [False] * 300 + [True] * 300 + [
        False,
        True,
    ]
    assert [row.doc_id for row in rows if not row.repeated_bytes] == [600]
    for row, text in zip(rows, texts):
        remaining = text.encode()
        for start, end in reversed(row.removed_spans):
            assert (
                row.doc_id == 601
                or remaining[start:end].decode().strip() in texts[row.doc_id - 300]
            )
            remaining = remaining[:start] + remaining[end:]
        assert row.text == remaining.decode()


def test_removes_duplicate_runs_of_repeated_words_or_characters(spark):
    runs = ["again " * 300, "tick tock " * 150, "one two three " * 100]
    runs += [unit * 1000 for unit in ("x", "y", "z", "=", "李", "ab")]
    texts = [
        f"{generate_text(n, 30)} {run} {generate_text((n, 1), 30)}"
        for n, run in enumerate(runs * 2)
    ]
    rows = sorted(deduplicate_substrings(documents(spark, enumerate(texts))).collect())
    for row, run in zip(rows[len(runs) :], runs, strict=True):
        assert row.removed_bytes > 0.85 * len(run.encode())
        assert row.text.startswith(generate_text(row.doc_id, 30))
        assert row.text.endswith(generate_text((row.doc_id, 1), 30))


def test_removes_passages_over_fifty_short_words_but_keeps_shorter_phrases(spark):
    def generate_numbers(seed, count):
        return " ".join(map(str, Random(str(seed)).choices(range(100), k=count)))

    passages = [
        generate_numbers(("shared", n), 51 if n < 100 else 20) for n in range(200)
    ]
    texts = [
        f"{generate_numbers(n, 30)} {part} {generate_numbers((n, 1), 30)}"
        for n, part in enumerate(passages * 2)
    ]
    rows = sorted(deduplicate_substrings(documents(spark, enumerate(texts))).collect())
    assert [row.doc_id for row in rows if row.removed_bytes] == list(range(200, 300))
    for row in rows[200:300]:
        for start, end in row.removed_spans:
            assert texts[row.doc_id][start:end] in texts[row.doc_id - 200]
