"""Benchmark decontamination using word-level Wu-Manber search.

Every window of consecutive words in a benchmark item is a pattern. A shift table, indexed by the
block of words under the cursor, gives the distance to the next possible match. On a zero shift,
the block's hash selects a bucket of candidate patterns, which are verified word by word.
See Wu and Manber, "A fast algorithm for multi-pattern searching".

The search tables are sent to the executors to avoid shuffling the documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from courtledger.llm import arrays
from courtledger.llm.frames import (
    ROW_KEY,
    merge_adjacent_spans,
    select_keyed_texts,
    stored,
)
from courtledger.llm.words import ALPHANUMERIC, Words, split_words, slice_text_batches
from courtledger.operators.groups import join_back

_BLOCK_WORDS = 3
# The text is split into lanes of this many words, whose cursors advance in one vectorised step.
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = 8 * 2**20,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each document's word overlap with the benchmark's (`item_id`, `text`) items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word
    is a hit if it is part of a match of `window` consecutive words of an item, or of a whole
    shorter item. The columns are `doc_id`, `text_hash`, `n_words`, `n_hit`, `hit_spans` (in words,
    end exclusive), `item_ids` (sorted strings) and `contaminated`: true if there are hits and they
    make up at least `min_percent` of the words. Pass-through `carry` columns follow the first two.

    The benchmark size is computed eagerly. Above `part_bytes` it is searched in parts, with the
    same result. A document or item without words matches nothing. A duplicate item is listed once,
    and one with a null id produces hits but is not listed. Duplicate documents each get a row.
    """
    texts = select_keyed_texts(docs, *carry)
    first_part, *other_parts = _split_benchmark(benchmark, part_bytes)
    hits = _search_benchmark_part(texts, first_part, window)
    if other_parts:
        keyed_texts = select_keyed_texts(docs)
        extra_hits = [
            stored(
                _search_benchmark_part(keyed_texts, part, window).filter(
                    "size(hit) > 0"
                )
            )
            for part in other_parts
        ]
        hits = _merged(hits, reduce(DataFrame.union, extra_hits))

    n_hit = F.size("hit").cast("long")
    return hits.select(
        *texts.drop("text").columns,
        "n_words",
        n_hit.alias("n_hit"),
        merge_adjacent_spans(
            col("hit"), transform("hit", lambda position: position + 1)
        ).alias("hit_spans"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    labelled_docs = find_contamination(
        docs, benchmark, carry=[struct("*").alias("document")], **options
    )
    return labelled_docs.filter(~col("contaminated")).select("document.*")


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the items into parts of at most `part_bytes`, not counting each part's longest item."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    size, num_parts = octet_length("text"), 1
    while True:
        part_id = pmod(xxhash64("item_id", "text"), lit(num_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        max_size = part_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return [items.filter(part_id == index) for index in range(num_parts)]
        num_parts = num_parts * max_size // part_bytes + 1


def _search_benchmark_part(texts: DataFrame, part: DataFrame, window: int) -> DataFrame:
    items = part.toArrow()
    words = split_words(items["text"], ALPHANUMERIC)
    widths = np.minimum(words.counts(), window)
    # A short pattern would limit every shift, so build separate tables for each width.
    tables = [
        _PatternIndex.of(words, np.flatnonzero(widths == width), width)
        for width in np.unique(widths[widths > 0]).tolist()
    ]
    search = partial(_search_batches, tables, items["item_id"].combine_chunks())
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        search,
        f"{passthrough_ddl}, n_words long, hit array<int>, item_ids array<string>",
    )


def _merged(hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    array_columns = ("hit", "item_ids")
    aggregated_hits = extra_hits.groupBy(ROW_KEY).agg(
        *[flatten(collect_set(name)).alias(f"more_{name}") for name in array_columns]
    )
    return join_back(hits, aggregated_hits, ROW_KEY, "left").withColumns(
        {
            name: coalesce(array_union(name, f"more_{name}"), name)
            for name in array_columns
        }
    )


@dataclass(frozen=True)
class _PatternIndex:
    """Wu-Manber search tables for the distinct windows of one `width`.

    Pattern `p` begins at `starts[p]` in the benchmark's `words`, and occurs in
    `items[item_offsets[p] : item_offsets[p + 1]]`. Patterns are sorted by their `keys`.
    """

    words: Words
    width: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Words, items: np.ndarray, width: int) -> Self:
        window_counts = words.counts()[items] - width + 1
        starts = arrays.concat_ranges(words.offsets[items], window_counts)
        hashes = words.hashes()
        keys = _bucket_keys(hashes, starts, width)

        # Rank the windows by key and then word by word, so only identical ones share a pattern id.
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        pattern_ids = np.unique(keys, return_inverse=True)[1]
        for offset in range(width):
            pattern_ids = np.unique(
                pattern_ids << 32 | word_ids[starts + offset], return_inverse=True
            )[1]
        unique_indices = np.unique(pattern_ids, return_index=True)[1]
        pattern_ids, items, _ = arrays.count_pairs(
            pattern_ids, np.repeat(items, window_counts)
        )

        block_width = _block_width(width)
        shifts = np.full(
            16 * len(starts) + 1, min(width - block_width + 1, 255), np.uint8
        )
        for distance in reversed(range(shifts[0])):
            block_hashes = arrays.window_hashes(
                hashes, starts + (width - block_width - distance), block_width
            )
            shifts[block_hashes % len(shifts)] = distance
        item_offsets = arrays.lengths_to_offsets(np.bincount(pattern_ids))
        return cls(
            words,
            width,
            shifts,
            keys[unique_indices],
            starts[unique_indices],
            item_offsets,
            items,
        )

    def occurrences(
        self, text: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of each match in `text`."""
        starts = self._stops(hashes)
        text_ends = text.offsets[np.searchsorted(text.offsets, starts, "right")]
        starts = starts[starts + self.width <= text_ends]
        keys = _bucket_keys(hashes, starts, self.width)
        pattern_ids = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")

        pending = np.flatnonzero(pattern_ids < bucket_ends)
        while len(pending):
            pending = pending[~self._equal(text, starts[pending], pattern_ids[pending])]
            pattern_ids[pending] += 1
            pending = pending[pattern_ids[pending] < bucket_ends[pending]]
        return starts[pattern_ids < bucket_ends], pattern_ids[pattern_ids < bucket_ends]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the starts of the candidate windows that the shift table cannot skip."""
        block_width = _block_width(self.width)
        num_windows = len(hashes) - self.width + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = arrays.window_hashes(
                hashes, cursors + (self.width - block_width), block_width
            )
            shifts = self.shifts[suffix_hashes % len(self.shifts)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _equal(
        self, text: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        for offset in range(self.width):
            expected = self.words.spelled(self.starts[pattern_ids] + offset)
            is_match &= pc.equal(text.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
        return is_match


def _block_width(width: int) -> int:
    return min(_BLOCK_WORDS, (width + 1) // 2)


def _bucket_keys(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Build each window's key from its last block's hash (the bucket), then its first block's."""
    block_width = _block_width(width)
    suffix_hashes = arrays.window_hashes(
        hashes, starts + (width - block_width), block_width
    )
    return suffix_hashes << 32 | arrays.window_hashes(hashes, starts, block_width) >> 32


def _search_batches(
    tables: list[_PatternIndex], item_ids: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        hashes, word_rows = words.hashes(), words.owners()
        is_hit = np.zeros(len(hashes), bool)
        rows, items = [word_rows[:0]], [word_rows[:0]]
        for table in tables:
            starts, pattern_ids = table.occurrences(words, hashes)
            is_hit |= arrays.window_coverage_mask(starts, table.width, len(is_hit))
            row_indices, pattern_ids, _ = arrays.count_pairs(
                word_rows[starts], pattern_ids
            )
            item_starts = table.item_offsets[pattern_ids]
            counts = table.item_offsets[pattern_ids + 1] - item_starts
            rows.append(np.repeat(row_indices, counts))
            items.append(table.items[arrays.concat_ranges(item_starts, counts)])

        row_indices, item_indices, _ = arrays.count_pairs(
            np.concatenate(rows), np.concatenate(items)
        )
        positions = pa.array(
            np.flatnonzero(is_hit) - words.offsets[word_rows[is_hit]], pa.int32()
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_words": words.counts(),
                "hit": arrays.build_list_array(
                    word_rows[is_hit], positions, len(batch)
                ),
                "item_ids": arrays.build_list_array(
                    row_indices, item_ids.take(item_indices), len(batch)
                ),
            }
        )
