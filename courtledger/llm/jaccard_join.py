"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the incidence matrix of documents and n-grams, the product of A and its transpose holds the
overlap of every pair. The rows are partitioned into blocks, and each task multiplies two blocks to
get one *tile* of the product. It keeps the pairs that meet the overlap threshold for their sizes.

Prefix filtering uses the same bounds to select a tile's rows. With the columns sorted by ascending
frequency, two similar rows share a column among the first few of each, their *prefixes*. For the
smaller row, that column lies in an even shorter prefix, its *core* (Xiao et al., "Efficient
similarity joins for near duplicate detection"). A row is sent only to tiles where it has a
candidate match. Most rows have a prefix of n-grams unique to them and are pruned entirely. Nothing
is sampled or capped; n-grams are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from courtledger.llm import arrays, exchange
from courtledger.llm.dealing import partition_into_chunks
from courtledger.llm.frames import (
    ROW_KEY,
    join_documents,
    select_keyed_texts,
    stored,
    exclude_documents,
)
from courtledger.llm.incidence import (
    IncidenceMatrix,
    find_component_roots,
    count_overlaps,
)
from courtledger.operators.components import find_connected_components
from courtledger.operators.groups import join_back, get_top_n_per_group

# Each row counts as at least this many entries, which caps the number of rows per block.
_MIN_ROW_ENTRIES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their word n-grams.

    Two texts match if their n-grams of `words` words have a similarity of at least `percent`.
    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `words` is one
    n-gram, and a null text or one without words matches nothing.

    `chunk_bytes` and `block_entries` set how much text and how many matrix entries a task holds.
    With more than `fan_out` chunks, n-gram counts are aggregated in two stages. These three
    settings do not affect the result.
    """

    words: int = 5
    percent: int = 80
    chunk_bytes: int = 6 * 2**20
    block_entries: int = 2**19
    fan_out: int = exchange.FAN_OUT

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Give at least one word, and a percentage from 1 to 100.")

    def needed_overlap(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of the given sizes to match."""
        return -(-self.percent * (first + second) // (100 + self.percent))

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to match a set of any size."""
        return -(-self.percent * sizes // 100)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between similar, distinct n-gram sets and each row's set membership.

    The edges have one row per pair, with `first_set`, `second_set`, `overlap` and `jaccard`. The
    memberships have `doc_id`, `n_shingles` and `set_id`. Rows with equal sets, including duplicate
    rows, share a `set_id`, which is null for a text without words. If only the groups are needed,
    use `find_near_duplicate_groups`, which avoids comparing every pair within a group.
    """
    rows = _rows(docs, similarity)
    sets = _distinct_sets(rows)
    pools = _assign_anchors(sets).withColumn("settled", lit(False))
    tiles = _build_candidate_tiles(sets, stored(_assign_blocks(pools, similarity)))
    edges = _with_texts(tiles, sets).applyInArrow(
        lambda tile: _compute_tile_edges(similarity, tile),
        "first_set binary, second_set binary, overlap long, jaccard double",
    )
    return edges, rows.select("doc_id", "n_shingles", "set_id")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `n_shingles` with its connected component.

    `component_id` is the component's smallest id, `component_size` is its row count, and `is_first`
    flags exactly one row with that id. Duplicate rows match each other if they contain words. Null
    ids sort last, and sharing an id is not enough to connect two rows.

    The diagonal blocks are multiplied first, each with its *anchor* row. Rows that this connects
    to the same anchor are marked `settled` and are not compared with each other again, so the cost
    of a very large group of near duplicates is linear in its size.
    """
    rows = _rows(docs, similarity)
    sets = _distinct_sets(rows)

    def build_forest(tiles: DataFrame) -> DataFrame:
        return _with_texts(tiles, sets).applyInArrow(
            lambda tile: _build_spanning_forest(similarity, tile),
            "node long, root long, anchor long",
        )

    row_blocks = stored(
        _assign_blocks(
            _assign_anchors(sets).withColumn("settled", lit(False)), similarity
        )
    )
    anchor_edges = stored(build_forest(_build_anchor_tiles(row_blocks)))
    settled_nodes = anchor_edges.filter("root = anchor").select(
        "node", "anchor", lit(True).alias("settled")
    )
    pools = row_blocks.select("node", "anchor", "entries").join(
        settled_nodes, ["node", "anchor"], "left"
    )
    pools = pools.withColumn(
        "settled", coalesce("settled", col("node") == col("anchor"))
    )
    remaining_edges = build_forest(
        _build_candidate_tiles(sets, stored(_assign_blocks(pools, similarity)))
    )

    both_directions = array(_edge("node", "root"), _edge("root", "node"))
    components = find_connected_components(
        anchor_edges.union(remaining_edges).select(inline(both_directions)), []
    )
    groups = sets.join(components, "node", "left").select(
        "set_id", coalesce("component", "node").alias("group")
    )
    return _label_components(rows, groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, unchanged, and all texts without words."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter(
        "component_size > 1"
    )
    duplicate_keys = stored(
        duplicates.groupBy(ROW_KEY)
        .agg(F.max("is_first").alias("one_stays"), F.min("is_first").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    first_row_copies = join_documents(
        docs, stored(duplicate_keys.filter("one_stays")), "inner"
    ).select(struct("document.*").alias("document"), "found.*")
    deduplicated = get_top_n_per_group(
        first_row_copies, ROW_KEY, [to_json("document")], 1
    ).select("document.*")
    return exclude_documents(docs, duplicate_keys).union(deduplicated)


def _rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the matrix rows, each with a `node` id and the shared n-grams of its `prefix`."""
    texts = select_keyed_texts(docs)
    chunks, buckets = partition_into_chunks(texts, similarity.chunk_bytes)
    route = exchange.ShuffleRoute(
        buckets,
        similarity.fan_out,
        keys=[np.uint32],
        tallies=[np.uint32],
        answers=[np.uint8],
    )
    rows = exchange.scatter_gather(
        chunks,
        route,
        partial(_request_frequencies, similarity, route),
        lambda asked: asked.groupBy("bucket").applyInArrow(
            _sum_columns, exchange.MESSAGE_SCHEMA
        ),
        partial(_compute_prefixes, similarity, buckets),
        f"{texts.schema.toDDL()}, n_shingles long, set_id binary, prefix array<long>, core long",
    )
    return stored(rows.withColumn("node", monotonically_increasing_id()))


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set that may have a match."""
    candidates = rows.filter("size(prefix) > 0").drop(*ROW_KEY)
    return stored(
        get_top_n_per_group(candidates, ["set_id"], ["node"], 1).drop("place")
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    entries = sets.select(
        "node", "n_shingles", "core", posexplode("prefix").alias("at", "gram")
    )
    return entries.select(
        "node", "n_shingles", "gram", expr("at < core").alias("in_core")
    )


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Assign each candidate row an `anchor`: the lowest node whose core overlaps its prefix."""
    entries = _explode_prefixes(sets)
    leader = F.min(when(col("in_core"), col("node"))).alias("leader")
    leaders = (
        entries.groupBy("gram")
        .agg(leader, count("*").alias("holders"))
        .filter("holders > 1 AND leader IS NOT NULL")
    )
    weight = greatest(F.max("n_shingles"), lit(_MIN_ROW_ENTRIES))
    matched_entries = join_back(entries, leaders, ["gram"])
    return matched_entries.groupBy("node").agg(
        F.min("leader").alias("anchor"), weight.alias("entries")
    )


def _assign_blocks(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each *pool* (rows sharing `anchor` and `settled`) into `parts` of bounded size."""
    num_parts = ceil(F.sum("entries") / similarity.block_entries)
    part_counts = rows.groupBy("anchor", "settled").agg(
        least(num_parts, count("*")).alias("parts")
    )
    part = pmod(xxhash64("node"), "parts")
    return join_back(rows, part_counts, ["anchor", "settled"]).withColumn("part", part)


def _block(prefix: str = "") -> Column:
    return struct(
        *[col(prefix + name).alias(name) for name in ("anchor", "settled", "part")]
    )


def _edge(node: str, neighbor: str) -> Column:
    return struct(col(node).alias("node"), col(neighbor).alias("neighbor"))


def _assign_tiles(rows: DataFrame, other_block: Column) -> DataFrame:
    """Assign each row to the tile of its own block and `other_block`, on one or both sides."""
    left = least(_block(), other_block)
    right = greatest(_block(), other_block)
    sides = (_block() == left).alias("in_left"), (_block() == right).alias("in_right")
    return rows.select(
        left.alias("left"), right.alias("right"), *sides, "node", "anchor"
    )


def _build_anchor_tiles(row_blocks: DataFrame) -> DataFrame:
    block_key = "anchor", "settled", "part"
    non_anchors = row_blocks.filter("node != anchor").select(*block_key, "node")
    anchors = (
        non_anchors.select(*block_key).distinct().withColumn("node", col("anchor"))
    )
    return _assign_tiles(non_anchors.union(anchors), _block())


def _build_candidate_tiles(sets: DataFrame, row_blocks: DataFrame) -> DataFrame:
    """Assign each row to its tiles for every pool in which its prefix has a candidate match."""
    entries = _explode_prefixes(sets).join(row_blocks, "node")
    # An entry outside its row's core can only match entries that are inside theirs.
    matching_core_flags = explode(array_distinct(array(lit(True), ~col("in_core"))))
    inverted_index = (
        entries.withColumn("in_core", matching_core_flags)
        .withColumnsRenamed(
            {name: f"other_{name}" for name in ("anchor", "settled", "parts")}
        )
        .groupBy("gram", "in_core", "other_anchor", "other_settled", "other_parts")
        .agg(F.min("node").alias("first_node"), F.max("node").alias("last_node"))
    )
    candidates = (
        join_back(entries, inverted_index, ["gram", "in_core"])
        .filter("NOT (settled AND other_settled AND anchor = other_anchor)")
        .filter("node != first_node OR node != last_node")
        .select(
            "node",
            "anchor",
            "settled",
            "part",
            "other_anchor",
            "other_settled",
            "other_parts",
        )
        .distinct()
    )
    other_part = explode(sequence(lit(0), col("other_parts") - 1))
    return _assign_tiles(
        candidates.withColumn("other_part", other_part), _block("other_")
    )


def _with_texts(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    return tiles.join(sets.select("node", "set_id", "text"), "node").groupBy(
        "left", "right"
    )


def _label_components(rows: DataFrame, groups: DataFrame) -> DataFrame:
    members = rows.join(groups, "set_id", "left").select(
        *ROW_KEY, "n_shingles", "node", "group"
    )
    members = stored(members)
    grouped = members.filter("group IS NOT NULL")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY, "node")
    group_stats = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    singletons = members.filter("group IS NULL").withColumns(
        {"first": sort_key, "size": lit(1)}
    )
    return (
        join_back(grouped, group_stats, ["group"])
        .unionByName(singletons)
        .select(
            *ROW_KEY,
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            col("size").alias("component_size"),
            (col("node") == col("first.node")).alias("is_first"),
        )
    )


def _column_keys(matrix: IncidenceMatrix, buckets: int) -> np.ndarray:
    """Key each entry by its bucket and 32 more hash bits. Collisions only inflate frequencies."""
    return (matrix.grams >> 32) % buckets << 32 | matrix.grams & 0xFFFFFFFF


def _request_frequencies(
    similarity: SimilarityConfig, route: exchange.ShuffleRoute, chunk: pa.Table
) -> pa.Table:
    matrix = IncidenceMatrix.of(chunk["text"], similarity.words)
    keys, counts = np.unique(_column_keys(matrix, route.buckets), return_counts=True)
    columns = keys.astype(np.uint32), counts.astype(np.uint32)
    return route.send(chunk["chunk"][0].as_py(), keys >> 32, *columns)


def _sum_columns(asked: pa.Table) -> pa.Table:
    """Respond with each column's sum, log-quantized to one byte. A single occurrence maps to 0."""
    keys, counts = exchange.unpack_messages(asked, np.uint32, np.uint32)
    column_indices = np.unique(keys, return_inverse=True)[1]
    log_freqs = np.minimum(
        6 * np.log2(np.bincount(column_indices, counts)), 255
    ).astype(np.uint8)
    return exchange.pack_responses(asked, log_freqs[column_indices])


def _compute_prefixes(
    similarity: SimilarityConfig, buckets: int, chunk: pa.Table, got: pa.Table
) -> pa.Table:
    matrix = IncidenceMatrix.of(chunk["text"], similarity.words)
    sizes = matrix.sizes
    rows = arrays.parent_indices(matrix.sizes)
    (log_freqs,) = exchange.unpack_messages(got, np.uint8)
    log_freqs = log_freqs[
        np.unique(_column_keys(matrix, buckets), return_inverse=True)[1]
    ]

    # N-grams unique to a row sort first in its prefix. They cannot match, so they are omitted.
    shared_counts = np.bincount(rows[log_freqs > 0], minlength=len(sizes))
    lengths = np.clip(
        shared_counts - similarity.least_overlap(sizes) + 1, 0, shared_counts
    )
    entries = np.flatnonzero((log_freqs > 0) & (lengths > 0)[rows])
    entries = entries[
        np.argsort(rows[entries] << 8 | log_freqs[entries], kind="stable")
    ]
    prefix = entries[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(shared_counts * (lengths > 0))[:-1], lengths
        )
    ]

    set_ids = [
        xxhash.xxh3_128_digest(matrix.grams[start:end]) if end > start else None
        for start, end in pairwise(arrays.lengths_to_offsets(sizes).tolist())
    ]
    ngrams = pa.array(matrix.grams[prefix].view(np.int64))
    return pa.table(
        {
            **{name: chunk[name] for name in ROW_KEY},
            "text": pc.if_else(lengths > 0, chunk["text"], ""),
            "n_shingles": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "prefix": arrays.build_list_array(rows[prefix], ngrams, len(sizes)),
            "core": shared_counts - similarity.needed_overlap(sizes, sizes) + 1,
        }
    )


def _find_similar_pairs(
    similarity: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the two row indices, overlap and union size of every matching pair in a tile."""
    matrix = IncidenceMatrix.of(tile["text"], similarity.words)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_left", "in_right")
    )
    product = count_overlaps(matrix.take(left), matrix.take(right))
    is_similar = product >= similarity.needed_overlap(
        matrix.sizes[left, None], matrix.sizes[right]
    )
    row, column = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left, right) else is_similar
    )
    first = left[row]
    second = right[column]
    overlap = product[row, column]
    return first, second, overlap, matrix.sizes[first] + matrix.sizes[second] - overlap


def _compute_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    first, second, overlap, union_size = _find_similar_pairs(similarity, tile)
    set_ids = {
        "first_set": tile["set_id"].take(first),
        "second_set": tile["set_id"].take(second),
    }
    return pa.table({**set_ids, "overlap": overlap, "jaccard": overlap / union_size})


def _build_spanning_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Reduce a tile's edges to one from each row to its `root`, preferring anchors as roots."""
    is_anchor = tile["node"].to_numpy() == tile["anchor"].to_numpy()
    tile = tile.take(np.argsort(~is_anchor))
    roots = find_component_roots(len(tile), *_find_similar_pairs(similarity, tile)[:2])
    forest = {
        "node": tile["node"],
        "root": tile["node"].take(roots),
        "anchor": tile["anchor"],
    }
    return pa.table(forest).filter(roots != np.arange(len(tile)))
