"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and the text is split at every word
end where the hash is a local minimum among the neighbouring words. Cut points depend only on local
context, so the interior of a passage yields the same chunks regardless of its position or of
earlier insertions. Chunks are compared by 128-bit digest across the corpus, and only the first
occurrence of each is kept. See Xia et al., "FastCDC", and Bjørner, Blass and Gurevich,
"Content-dependent chunking for differential compression, the local maximum approach".
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from courtledger.llm import arrays
from courtledger.llm.frames import (
    ROW_KEY,
    bind_once,
    select_keyed_texts,
    replace_spans,
    stored,
)
from courtledger.llm.words import Words, split_words, slice_text_batches
from courtledger.operators.groups import join_back

_GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint32)
_WINDOW_BYTES = 32
_MAX_BYTES_WITHOUT_BOUNDARY = 64
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_CONTEXT_COLUMNS = [
    "word_start",
    "word_end",
    "reach_start",
    "reach_end",
    "before",
    "after",
]


def split_chunks(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Return one row per chunk: `doc_id`, `text_hash`, `start` and `end` in bytes, and the digest.

    Chunks cover their text without gaps and have about `2 * radius + 1` words. A null or empty
    text has no chunks. `again` flags a chunk that occurred earlier in the same text.

    A chunk spans the words `[word_start, word_end)`. A duplicate passage starting before word
    `reach_start` would also include the previous chunk, and one ending past `reach_end` the next.
    `before` and `after` fingerprint 32 words on each side: one hash bit per word, nearest lowest.
    """
    texts = select_keyed_texts(docs)
    chunk_ddl = "start int, end int, digest_low long, digest_high long, again boolean"
    context_ddl = ", ".join(f"{name} int" for name in _CONTEXT_COLUMNS)
    schema = f"{texts.select(ROW_KEY).schema.toDDL()}, {chunk_ddl}, {context_ddl}"
    return texts.mapInArrow(partial(_chunk_batches, radius), schema)


def deduplicate_substrings(
    docs: DataFrame, radius: int = 3, min_bytes: int = 100, min_words: int = 51
) -> DataFrame:
    """Return each document's `doc_id` and its `text` with duplicate passages removed.

    A chunk is a duplicate if it occurs in a document with a smaller id, or earlier in the same
    text. A run of duplicates is removed if it has at least `min_bytes`, or could be the interior of
    a passage of `min_words`, whatever its byte length. Passage length is estimated from the context
    words for a chunk that occurs twice, and from the extent of the neighbouring chunks for one that
    occurs more often. Other runs are treated as common phrases and kept.

    Up to a chunk's worth of words remains at either edge of a duplicate passage. `removed_spans`
    are byte ranges of the original text, `removed_bytes` is their total, and `repeated_bytes` also
    counts the first occurrences, which are kept.

    A null text becomes empty, as does an exact copy of `min_bytes` or more. Null ids rank last.
    Rows sharing an id are not deduplicated against each other, so identical rows get equal output.
    """
    chunks = split_chunks(docs, radius)
    # The duplicate passage ends where the contexts of a chunk's two occurrences differ.
    context_diffs = [
        when(count("*") == 2, bit_xor(side)).alias(f"differs_{side}")
        for side in ("before", "after")
    ]
    duplicate_digests = (
        chunks.groupBy(_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("occurrences"),
            *context_diffs,
        )
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    is_duplicate = col("again") | ~col("doc_id").eqNullSafe(col("first_id"))

    def meets_min_length(run: Column) -> Column:
        return (run.span.end - run.span.start >= min_bytes) | (run.reach >= min_words)

    def find_long_spans(selected_chunks: Column) -> Column:
        return F.filter(
            bind_once(selected_chunks, _merge_adjacent_chunks), meets_min_length
        )["span"]

    reach_start = greatest(
        "reach_start", col("word_start") - _lowest_set_bit("differs_before")
    )
    reach_end = least("reach_end", col("word_end") + _lowest_set_bit("differs_after"))
    reach_columns = reach_start.alias("reach_start"), reach_end.alias("reach_end")
    chunk_struct = struct("start", "end", *reach_columns, is_duplicate.alias("later"))
    duplicate_spans = stored(
        join_back(chunks, stored(duplicate_digests), _DIGEST_COLUMNS)
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_set(chunk_struct)).alias("chunks"))
        .select(
            *ROW_KEY,
            find_long_spans(F.filter("chunks", lambda chunk: chunk.later)).alias(
                "spans"
            ),
            _total_span_bytes(find_long_spans(col("chunks"))).alias("repeated_bytes"),
        )
    )
    spans = coalesce("spans", array())
    # The spans table grows with the corpus, so use a sort-merge join and never broadcast it.
    return join_back(
        select_keyed_texts(docs), duplicate_spans.hint("merge"), ROW_KEY, "left"
    ).select(
        "doc_id",
        replace_spans(col("text"), spans, "").alias("text"),
        spans.alias("removed_spans"),
        _total_span_bytes(spans).alias("removed_bytes"),
        zeroifnull("repeated_bytes").alias("repeated_bytes"),
    )


def gear_hashes(data: bytes) -> np.ndarray:
    """Return the 32-bit state of the rolling hash `2 * state + gear[byte]` after each byte."""
    return _apply_rolling_hash(_GEAR_TABLE[np.frombuffer(data, np.uint8)])


def _apply_rolling_hash(states: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16):
        states[shift:] += states[:-shift] << shift
    return states


def _total_span_bytes(spans: Column) -> Column:
    return aggregate(spans, lit(0), lambda total, span: total + (span.end - span.start))


def _lowest_set_bit(column: str) -> Column:
    """Return the index of the lowest set bit, or null if no bit is set."""
    bits = col(column).cast("long")
    return when(bits != 0, bit_count(bits.bitwiseAND(-bits) - 1))


def _merge_adjacent_chunks(chunks: Column) -> Column:
    """Merge sorted, adjacent `chunks` into runs, with a `span` in bytes and a `reach` in words."""
    first_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk.start.eqNullSafe(get(chunks, i - 1).end)
    )
    last_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk.end.eqNullSafe(get(chunks, i + 1).start)
    )
    return zip_with(
        first_chunks,
        last_chunks,
        lambda first, last: struct(
            struct(first.start.alias("start"), last.end.alias("end")).alias("span"),
            (last.reach_end - first.reach_start).alias("reach"),
        ),
    )


def _compute_chunk_context(
    words: Words, radius: int, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the `_CONTEXT_COLUMNS` of each chunk, clipped to its own text."""
    word_ends = np.concatenate(
        (np.zeros(radius, np.int64), words.ends, [len(words.data)])
    )
    window_starts = (
        word_ends[np.searchsorted(words.ends, np.append(0, starts)[:-1])]
        - _WINDOW_BYTES
    )
    reach_starts = np.searchsorted(words.starts, window_starts, "right")
    reach_ends = (
        np.searchsorted(words.ends, np.append(ends, len(words.data))[1:]) + radius
    )
    batch_bounds = np.array(
        [
            *np.searchsorted(words.ends, [starts, ends], "right"),
            reach_starts,
            reach_ends,
        ]
    )
    counts = words.counts()[rows]
    text_bounds = np.clip(batch_bounds - words.offsets[rows], 0, counts)

    bits = np.pad(words.hashes() & 1, 1).astype(np.uint32)
    before = (
        _apply_rolling_hash(bits.copy())[batch_bounds[0]]
        & (1 << np.minimum(text_bounds[0], 32)) - 1
    )
    after = (
        _apply_rolling_hash(bits[::-1].copy())[-2 - batch_bounds[1]]
        & (1 << np.minimum(counts - text_bounds[1], 32)) - 1
    )
    return np.array([*text_bounds, before, after]).astype(np.int32)


def _find_cut_points(words: Words, radius: int) -> np.ndarray:
    """Return the word ends where the hash is a local minimum, using only bytes of the same text.

    Ties count as minima; otherwise text that repeats every few words would never be split.
    """
    rolling_hashes = gear_hashes(words.data)
    ends = np.sort(
        np.concatenate((words.ends, _find_unspaced_word_ends(words, rolling_hashes)))
    )
    rows = np.searchsorted(words.text_starts, ends, "right") - 1
    eligible = ends - words.text_starts[rows] >= _WINDOW_BYTES
    ends, rows = ends[eligible], rows[eligible]
    states = arrays.mix64(rolling_hashes[ends - 1])
    minima = np.arange(radius, len(ends) - radius)
    for distance in range(1, radius + 1):
        neighbours = np.minimum(states[minima - distance], states[minima + distance])
        minima = minima[states[minima] <= neighbours]
    return ends[minima[rows[minima - radius] == rows[minima + radius]]]


def _find_unspaced_word_ends(words: Words, rolling_hashes: np.ndarray) -> np.ndarray:
    """Return synthetic word ends for unspaced text, selecting about one character in three by hash.

    In a run of a few repeating characters the hash may select none. Each one then ends a word.
    """
    is_long = words.ends - words.starts > _WINDOW_BYTES
    scan_starts = words.starts[is_long] + _WINDOW_BYTES
    positions = arrays.concat_ranges(scan_starts, words.ends[is_long] - scan_starts)
    is_char_boundary = np.frombuffer(words.data, np.uint8)[positions] & 0xC0 != 0x80
    is_selected = is_char_boundary & (rolling_hashes[positions - 1] % 3 == 0)
    is_scan_start = np.diff(positions, prepend=-1) > 1
    last_boundary = np.maximum.accumulate(
        np.where(is_selected | is_scan_start, positions, 0)
    )
    return positions[
        is_selected
        | is_char_boundary & (positions - last_boundary > _MAX_BYTES_WITHOUT_BOUNDARY)
    ]


def _chunk_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], fold_case=False)
        cut_points = _find_cut_points(words, radius)
        starts = np.sort(np.concatenate((words.text_starts[:-1], cut_points)))
        ends = np.sort(np.concatenate((words.text_starts[1:] - 1, cut_points)))
        starts, ends = starts[starts < ends], ends[starts < ends]
        rows = np.searchsorted(words.text_starts, starts, "right") - 1

        spans = zip(starts.tolist(), ends.tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(words.data[start:end]) for start, end in spans]
        )
        low, high = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        order = np.lexsort((low, high))
        seen_in_text = np.empty(len(order), bool)
        seen_in_text[order] = ~arrays.run_start_mask(
            low[order], high[order], rows[order]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ROW_KEY},
                "start": (starts - words.text_starts[rows]).astype(np.int32),
                "end": (ends - words.text_starts[rows]).astype(np.int32),
                **dict(zip(_DIGEST_COLUMNS, (low, high))),
                "again": seen_in_text,
                **dict(
                    zip(
                        _CONTEXT_COLUMNS,
                        _compute_chunk_context(words, radius, starts, ends, rows),
                    )
                ),
            }
        )
