"""Main text extraction that learns each host's boilerplate from a suffix array of its pages.

The token streams of a host's pages are concatenated and their suffixes sorted. Long substrings
that appear on many of the host's pages are treated as template text or ads. Blocks covered by them
are removed, and unique text is kept. Repetition cannot detect boilerplate that varies by page, such
as reader comments, or any on a host with only a page or two, so those cases rely on the markup.

No task holds all of a large host. Its pages are split into shards, each shard's suffix array yields
locally frequent candidate substrings, and all shards then count the candidates. A substring that is
frequent on the host is frequent in at least one shard, so the counts and the result match those of
a single suffix array per host.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from courtledger.llm import arrays
from courtledger.llm.dealing import (
    choose_partition_count,
    compute_size_stats,
    with_distribution_key,
)
from courtledger.llm.frames import stored, text_or_empty
from courtledger.llm.html_blocks import (
    COMMON,
    RECURRING,
    UBIQUITOUS,
    UNIQUE,
    Page,
    find_article_blocks,
    parse_page,
)
from courtledger.llm.suffix_array import count_pages_per_substring
from courtledger.llm.words import split_words, slice_text_batches
from courtledger.operators.groups import join_back

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"
_LAYOUT_COLUMNS = ["flags", "elements", "parents", "kinds", "paths"]
_PAGE_OVERHEAD_BYTES = 256
# Each page group is processed by one task and holds about this many host shards or more.
_PARTS_PER_GROUP = 4
# Shards are large enough for a recurring substring to appear on about this many pages. In a
# smaller shard, every substring would count as frequent.
_MIN_RECURRENCES = 4


class PageFrequencyThreshold(NamedTuple):
    """Requires occurrence on more than `share` of a host's pages, and on at least `pages` pages."""

    share: float
    pages: int


@dataclass(frozen=True)
class RepetitionThresholds:
    """Three increasing page frequency thresholds for substrings of `min_tokens` tokens.

    A block gets the highest repetition level whose substrings cover at least `min_cover` of it.
    Blocks shorter than `min_tokens` must repeat in full at the same DOM path. `group_bytes` is the
    target amount of markup per task and does not affect the result.
    """

    min_tokens: int = 6
    recurring: PageFrequencyThreshold = PageFrequencyThreshold(0.02, 3)
    common: PageFrequencyThreshold = PageFrequencyThreshold(0.5, 3)
    ubiquitous: PageFrequencyThreshold = PageFrequencyThreshold(0.9, 8)
    min_cover: float = 0.7
    group_bytes: int = 6 * 2**20


def extract_main_text(
    pages: DataFrame, repeats: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with blocks joined by spaces.

    `n_blocks` counts the visible blocks, `n_repeated_blocks` those repeated across the host and
    `n_kept_blocks` those in the text. Null or empty `html` yields empty text, and malformed markup
    is parsed on a best-effort basis. Pages without a host in their `url` count as one host. Every
    input row, including duplicates, counts as a separate page and produces one output row. Other
    columns are ignored.
    """
    host_hash = xxhash64(regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1))
    markup_df = pages.select(
        "page_id",
        "url",
        host_hash.alias("host"),
        make_valid_utf8(text_or_empty("html")).alias("text"),
    )
    max_shards = col("host_pages") * repeats.recurring.share / _MIN_RECURRENCES
    num_shards = ceil(
        least(col("size") * _PARTS_PER_GROUP / repeats.group_bytes, max_shards)
    )
    hosts_df = compute_size_stats(
        markup_df, _PAGE_OVERHEAD_BYTES, "host"
    ).withColumnRenamed("rows", "host_pages")
    hosts_df = stored(hosts_df.withColumn("parts", num_shards))
    total_bytes, max_skew_bytes = (
        hosts_df.agg(F.sum("size"), F.max("flood")).fillna(0).first()
    )
    num_groups = choose_partition_count(
        pages.sparkSession, total_bytes, repeats.group_bytes
    )

    def assign_group(shard: Column) -> Column:
        return pmod(pmod("host", lit(num_groups)) + shard, lit(num_groups))

    def replicate_to_shards(substrings: DataFrame, *extra_columns: str) -> GroupedData:
        last_shard = least("parts", lit(num_groups)) - 1
        replicated_df = substrings.withColumn(
            "part", explode(sequence(lit(0), last_shard))
        )
        group = assign_group(col("part")).alias("group")
        return replicated_df.select(group, "substring", *extra_columns).groupBy("group")

    def meets_threshold(share: float, pages: int) -> Column:
        return (col("pages") > share * col("host_pages")) & (col("pages") >= pages)

    large_hosts_df = stored(hosts_df.where("parts > 1").select("host", "parts"))
    markup_df = join_back(
        with_distribution_key(markup_df, max_skew_bytes > repeats.group_bytes),
        large_hosts_df,
        ["host"],
        "left",
    )
    markup_df = markup_df.withColumn(
        "group", assign_group(zeroifnull(pmod("lot", "parts")))
    ).drop("lot")
    layout_schema = ", ".join(f"{name} array<int>" for name in _LAYOUT_COLUMNS)
    parsed_df = markup_df.mapInArrow(
        _parse_batches, f"{markup_df.schema.toDDL()}, {layout_schema}"
    )
    grouped = parsed_df.repartition("group").groupBy("group")

    candidates_df = grouped.applyInArrow(
        lambda group: _find_candidate_substrings(repeats, group),
        "host long, substring long",
    )
    page_counts_df = grouped.cogroup(
        replicate_to_shards(candidates_df.distinct().join(hosts_df, "host"))
    ).applyInArrow(
        lambda group, substrings: _count_substring_pages(repeats, group, substrings),
        "host long, substring long, pages long",
    )
    level = when(meets_threshold(*repeats.ubiquitous), UBIQUITOUS)
    level = level.when(meets_threshold(*repeats.common), COMMON)
    repeated_df = (
        page_counts_df.groupBy("host", "substring")
        .agg(F.sum("pages").alias("pages"))
        .join(hosts_df, "host")
        .where(meets_threshold(*repeats.recurring))
        .withColumn("level", level.otherwise(RECURRING))
    )
    counts_schema = "n_blocks long, n_repeated_blocks long, n_kept_blocks long"
    return grouped.cogroup(replicate_to_shards(repeated_df, "level")).applyInArrow(
        lambda group, substrings: _extract(repeats, group, substrings),
        f"{markup_df.select('page_id', 'url', 'text').schema.toDDL()}, {counts_schema}",
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the markup with its text blocks, one per line, and add the layout columns."""
    for batch in slice_text_batches(batches):
        parsed = [parse_page(html) for html in batch["text"].to_pylist()]
        columns = dict(zip(batch.column_names, batch.columns))
        columns["text"] = pa.array(
            ["\n".join(page.texts) for page in parsed], pa.string()
        )
        for name in _LAYOUT_COLUMNS:
            columns[name] = pa.array(
                [getattr(page, name) for page in parsed], pa.list_(pa.int32())
            )
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class _TokenStream:
    """The concatenated `tokens` of a group's pages and the `lengths` of their blocks. `pages` holds
    the page index at each position, or -1 if a substring starting there would overrun its block.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, group: pa.Table, width: int) -> Self:
        """Tokenize a group, padding short blocks with their path hash and salting by host."""
        block_counts, element_counts = (
            pc.list_value_length(group[n]).to_numpy() for n in ("flags", "paths")
        )
        block_pages = arrays.parent_indices(block_counts)
        block_elements = (
            arrays.lengths_to_offsets(element_counts)[block_pages]
            + pc.list_flatten(group["elements"]).to_numpy()
        )
        paths = pc.list_flatten(group["paths"]).to_numpy()[block_elements]

        lines = pc.split_pattern(group["text"].filter(block_counts > 0), "\n")
        words = split_words(pc.list_flatten(lines))
        lengths = np.maximum(words.counts(), width)
        block_starts = arrays.lengths_to_offsets(lengths)[:-1]
        tokens = np.repeat(arrays.mix64(paths), lengths)
        tokens[arrays.concat_ranges(block_starts, words.counts())] = words.hashes()
        tokens ^= np.repeat(group["host"].to_numpy()[block_pages], lengths).view(
            np.uint64
        )

        pages = np.full(len(tokens), -1)
        window_counts = lengths - width + 1
        pages[arrays.concat_ranges(block_starts, window_counts)] = np.repeat(
            block_pages, window_counts
        )
        return cls(tokens, lengths, pages)

    def names(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return hashes that identify the substrings at `starts` across all groups."""
        return arrays.window_hashes(self.tokens, starts, width).view(np.int64)

    def find(self, substrings: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and the index in `substrings` of every match."""
        starts = np.flatnonzero(self.pages >= 0)
        indices = pd.Index(substrings["substring"].to_numpy()).get_indexer(
            self.names(starts, width)
        )
        return starts[indices >= 0], indices[indices >= 0]


def _find_candidate_substrings(
    repeats: RepetitionThresholds, group: pa.Table
) -> pa.Table:
    stream = _TokenStream.of(group, repeats.min_tokens)
    starts, page_counts = count_pages_per_substring(
        stream.tokens, stream.pages, repeats.min_tokens
    )
    _, host_indices, pages_per_host = np.unique(
        group["host"].to_numpy(), return_inverse=True, return_counts=True
    )
    min_pages = np.floor(repeats.recurring.share * pages_per_host[host_indices]) + 1
    # An unsharded host has all its pages in this group, so the absolute minimum also applies.
    min_pages = np.maximum(
        min_pages, repeats.recurring.pages * group["parts"].is_null().to_numpy()
    )
    starts = starts[page_counts >= min_pages[stream.pages[starts]]]
    substrings = stream.names(starts, repeats.min_tokens)
    return pa.table(
        {"host": group["host"].take(stream.pages[starts]), "substring": substrings}
    )


def _count_substring_pages(
    repeats: RepetitionThresholds, group: pa.Table, substrings: pa.Table
) -> pa.Table:
    stream = _TokenStream.of(group, repeats.min_tokens)
    starts, substring_indices = stream.find(substrings, repeats.min_tokens)
    substring_indices, page_indices, _ = arrays.count_pairs(
        substring_indices, stream.pages[starts]
    )
    substring_indices, first_indices, page_counts = np.unique(
        substring_indices, return_index=True, return_counts=True
    )
    matched = substrings["substring"].take(substring_indices)
    return pa.table(
        {
            "host": group["host"].take(page_indices[first_indices]),
            "substring": matched,
            "pages": page_counts,
        }
    )


def _extract(
    repeats: RepetitionThresholds, group: pa.Table, substrings: pa.Table
) -> pa.Table:
    stream = _TokenStream.of(group, repeats.min_tokens)
    starts, substring_indices = stream.find(substrings, repeats.min_tokens)
    match_levels = substrings["level"].to_numpy()[substring_indices]
    levels = np.full(len(stream.lengths), UNIQUE)
    for level in (RECURRING, COMMON, UBIQUITOUS):
        is_covered = arrays.window_coverage_mask(
            starts[match_levels >= level], repeats.min_tokens, len(stream.tokens)
        )
        covered_counts = np.add.reduceat(
            is_covered, arrays.lengths_to_offsets(stream.lengths)[:-1], dtype=np.int64
        )
        levels[covered_counts >= repeats.min_cover * stream.lengths] = level

    rows, levels = [], iter(levels.tolist())
    for text, *layout in zip(
        *(group[name].to_pylist() for name in ("text", *_LAYOUT_COLUMNS))
    ):
        page = Page(text.split("\n"), *layout)
        page_levels = list(islice(levels, len(page.flags)))
        article_texts = [
            page.texts[block] for block in find_article_blocks(page, page_levels)
        ]
        num_repeated = len(page_levels) - page_levels.count(UNIQUE)
        rows.append(
            (
                " ".join(article_texts),
                len(page_levels),
                num_repeated,
                len(article_texts),
            )
        )
    count_fields = dict.fromkeys(
        ("n_blocks", "n_repeated_blocks", "n_kept_blocks"), pa.int64()
    )
    results = pa.Table.from_struct_array(
        pa.array(rows, pa.struct({"text": pa.string(), **count_fields}))
    )
    return results.add_column(0, "page_id", group["page_id"]).add_column(
        1, "url", group["url"]
    )
