"""Score texts with a probabilistic suffix tree over words.

The tree is built one depth at a time from sufficiently frequent contexts. A context is retained
if its next-word distribution diverges from that of its longest proper suffix, and each word is
scored in the longest retained context that precedes it. See Ron, Singer and Tishby,
"The power of amnesia".

The most frequent contexts form the *trunk*. Its few nodes are broadcast, while their next-word
counts are partitioned across many buckets. All other contexts form subtrees (`twigs`), each held
entirely in one of a second set of buckets and pruned by the same criteria. The subtrees, vocabulary
and counts cover the whole training corpus, grow with it and stay distributed. Words and contexts
are compared by 64-bit hashes.

The n-grams are several times the size of their text, so a large corpus is counted and scored in a
few passes, each of which materializes its result and frees its intermediate data. Scoring shuffles
neither the texts nor the model, and a Bloom filter avoids most lookups of pruned subtrees.
"""

import gc
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from courtledger.llm import arrays, exchange, twigs
from courtledger.llm.context_tree import (
    INTERPOLATION_WEIGHTS,
    BucketCounts,
    ContextTree,
    NodeSymbolPairs,
    find_frequent_contexts,
    build_token_stream,
)
from courtledger.llm.dealing import choose_partition_count
from courtledger.llm.frames import scratch_tables, stored, stored_by, text_or_empty
from courtledger.llm.sieve import BloomFilter
from courtledger.llm.twigs import NGrams
from courtledger.llm.words import slice_text_batches
from courtledger.session import default_settings

_PAIR_DTYPES = np.uint64, np.int32
# A probability, the symbol's count in the trunk, and the backoff weight from subtree to trunk.
# Trunk responses set the backoff weight to 1 if they come from the root, and to 0 otherwise.
_RESPONSE_DTYPES = np.float32, np.uint64, np.float32
_MAX_SCORING_PASSES = 4
# Slices are sized so that their arrays fit in the CPU cache.
_SLICE_BYTES = 2**18
_SLICE_TOKENS = 2**15
# Just below the 32 MiB cap on glibc's dynamic mmap threshold, under which freed memory is reused.
_REUSED_BYTES = 2**25 - 2**17
_SPARK_CONF = {
    # An executor holds each Arrow batch off-heap, plus a second copy in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    # Messages are already compressed and rarely repeat.
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
}
# Sentinel for side-output messages that are not routed to any bucket.
_FINGERPRINT_BUCKET = -1
_BYTE_SHIFTS = 0, 8, 16, 24


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Settings that control which contexts the tree evaluates and retains.

    A context has up to `max_depth` words and must precede at least `min_count` training tokens. It
    is retained if its smoothed distribution diverges from its suffix's by `min_divergence` nats per
    token and by `min_evidence` nats in total.

    The other settings do not affect the model. Contexts that precede about `trunk_share` of all
    tokens are broadcast, and a task holds `chunk_bytes` of text at a time. With more than `fan_out`
    buckets, counts are aggregated in two stages. Text of up to `pass_bytes` takes a single pass.
    """

    max_depth: int = 3
    trunk_share: float = 1e-5
    min_count: int = 8
    min_divergence: float = 0.01
    min_evidence: float = 3.0
    chunk_bytes: int = 6 * 2**20
    fan_out: int = exchange.FAN_OUT
    pass_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_count < 2 or self.trunk_share <= 0:
            raise ValueError(
                "Give a depth from 1, a count from 2 and a positive share."
            )

    def weights(self, gains: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each context's highest-gain weight, or 0 if it fails the divergence test."""
        min_gain = np.maximum(self.min_divergence * counts, self.min_evidence)
        return INTERPOLATION_WEIGHTS[np.argmax(gains, axis=0)] * (
            np.max(gains, axis=0) >= min_gain
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree with contexts of up to `max_depth` words.

    `tree` is the trunk. `counts` holds the next-word counts of its contexts and `twigs` holds the
    retained subtrees; each is a materialized table of `buckets` buckets. `sieve` is a Bloom filter
    containing every retained subtree.
    """

    tree: ContextTree
    counts: DataFrame
    twigs: DataFrame
    sieve: BloomFilter
    buckets: int
    max_depth: int


def fit_suffix_tree(
    docs: DataFrame, growth: TreeGrowthConfig = TreeGrowthConfig()
) -> SuffixTreeModel:
    """Fit a model on every token of `docs`: the words of each text and an end-of-text token.

    Texts are split on ASCII whitespace, with A-Z lowercased. A null or empty text has only the
    end-of-text token, and duplicate rows count each time. With no documents, every token is unknown.
    """
    with default_settings(docs.sparkSession, _SPARK_CONF):
        return _fit_model(docs.select(text_or_empty().alias("text")), growth)


def _fit_model(texts: DataFrame, growth: TreeGrowthConfig) -> SuffixTreeModel:
    tree, total_tokens, total_bytes = _build_trunk(texts, growth)
    num_buckets = choose_partition_count(
        texts.sparkSession, total_tokens, growth.chunk_bytes // 4
    )
    key_dtypes = NGrams.types(growth.max_depth)
    route = exchange.ShuffleRoute(
        2 * num_buckets, growth.fan_out, keys=key_dtypes, tallies=[np.int64]
    )
    layout = _BucketLayout(tree, num_buckets, growth.max_depth)

    def run_counting_pass(wanted: range) -> DataFrame:
        count_entries = partial(_count_entries, layout, route, growth, wanted)
        by_bucket = route.deliver(
            texts.mapInArrow(count_entries, exchange.MESSAGE_SCHEMA)
        ).groupBy("bucket")
        return stored(
            by_bucket.applyInArrow(
                lambda messages: _merge_counts(num_buckets, growth, messages),
                exchange.MESSAGE_SCHEMA,
            )
        )

    # Balance the passes: the pairs plus this share of the n-grams are about as large as the rest.
    split_bucket = (
        num_buckets + num_buckets * 2 // 5
        if total_bytes > growth.pass_bytes
        else route.buckets
    )
    bucket_ranges = filter(
        None, [range(split_bucket), range(split_bucket, route.buckets)]
    )
    num_tasks = num_buckets // 2
    with scratch_tables() as keep_table:
        merged = reduce(DataFrame.union, map(run_counting_pass, bucket_ranges))
        in_trunk = col("bucket") < num_buckets
        counts = keep_table(stored_by, merged.filter(in_trunk), "bucket", num_tasks)
        tree = _with_counts(tree, counts)
        for depth in range(1, tree.depth + 1):
            tree = _select_trunk_contexts(tree, counts, depth, growth)
        selected = _select_subtree_contexts(
            tree, counts, merged.filter(~in_trunk), num_buckets, growth
        )
        selected = keep_table(stored_by, selected, "bucket", num_tasks)
    is_fingerprint = col("bucket") == _FINGERPRINT_BUCKET
    retained = selected.filter(~is_fingerprint)
    bloom_filter = BloomFilter.of(selected.filter(is_fingerprint))
    return SuffixTreeModel(
        tree, counts, retained, bloom_filter, num_buckets, growth.max_depth
    )


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    chunk_bytes: int = TreeGrowthConfig.chunk_bytes,
    fan_out: int = TreeGrowthConfig.fan_out,
    pass_bytes: int = TreeGrowthConfig.pass_bytes,
) -> DataFrame:
    """Return each row's `doc_id` and `score`, the log10 probability of its words and end token.

    The result also has `n_tokens`, `n_known` (tokens seen in training), `n_in_context` (tokens
    scored in a context longer than the root) and `base_score`, the unigram score from the root
    alone. All out-of-vocabulary words map to one symbol. A null or empty text has one token, and
    duplicate rows get the same score.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_passes = min(math.ceil(total_bytes / pass_bytes), _MAX_SCORING_PASSES)
    # When the input is much larger than the training corpus, replicate buckets to spread the load.
    num_replicas = math.ceil(
        total_bytes / (num_passes * chunk_bytes * 2 * model.buckets)
    )
    assigned_pass = pmod(xxhash64(*texts.columns), lit(num_passes))

    def score_pass(pass_index: int) -> DataFrame:
        with default_settings(
            docs.sparkSession, _SPARK_CONF
        ), scratch_tables() as keep_table:
            pass_texts = texts.filter(assigned_pass == pass_index)
            return keep_table(
                stored,
                _run_scoring_pass(
                    pass_texts, model, num_replicas, chunk_bytes, fan_out
                ),
            )

    return reduce(DataFrame.union, map(score_pass, range(num_passes)))


@cache
def _prepare_worker() -> None:
    """Tune each Python worker once to cut GC and allocation overhead in its many short tasks.

    Spark runs garbage collection after every task, and freezing avoids rescanning loaded modules.
    Once a block has been freed, glibc retains up to twice its size for new arrays instead of
    requesting fresh pages from the OS. The block is never accessed, so it uses no physical memory.
    """
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield a task's rows as tables of about `chunk_bytes`, each made of small record batches."""
    _prepare_worker()
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, min(chunk_bytes, _SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_trunk(
    texts: DataFrame, growth: TreeGrowthConfig
) -> tuple[ContextTree, int, int]:
    """Return the trunk to broadcast, without counts, and the corpus size in tokens and bytes.

    Each chunk emits the contexts that reach `trunk_share` locally. A context is therefore
    undercounted by less than that share of all tokens, which bounds how far a subtree can exceed
    the trunk's threshold.
    """
    names = ["depth", "parent", "oldest", "n"]

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, growth.chunk_bytes):
            tokens = np.concatenate(
                [
                    build_token_stream(text_slice)[0]
                    for text_slice in chunk["text"].chunks
                ]
            )
            # Emit the token and byte counts as rows of depth 0.
            yield pa.record_batch(
                [[0, 0], [0, 0], [0, 1], [len(tokens), chunk.nbytes]], names
            )
            levels = find_frequent_contexts(
                tokens, growth.trunk_share * len(tokens), growth.max_depth
            )
            for depth, level in enumerate(levels, start=1):
                columns = [column.view(np.int64) for column in level]
                yield pa.record_batch(
                    [np.full_like(columns[0], depth), *columns], names
                )

    partial_counts = texts.mapInArrow(
        count_contexts, ", ".join(f"{name} long" for name in names)
    )
    totals = stored(partial_counts.groupBy(*names[:3]).agg(F.sum("n").alias("n")))
    is_root = col("depth") == 0
    total_tokens, total_bytes = [
        row.n for row in sorted(totals.filter(is_root).collect())
    ] or (0, 0)
    is_frequent = col("n") >= max(growth.min_count, growth.trunk_share * total_tokens)
    table = totals.filter(is_frequent & ~is_root).drop("n").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    depths, parents, oldest = (column.to_numpy() for column in table.columns)
    tree = ContextTree.planted(depths, parents.view(np.uint64), oldest.view(np.uint64))
    return tree, total_tokens, total_bytes


@dataclass(frozen=True)
class _BucketedEntries:
    """Deduplicated entries as `columns` sorted by `buckets`. `which` maps inputs to entries."""

    buckets: np.ndarray
    columns: list[np.ndarray]
    which: np.ndarray

    @classmethod
    def of_pairs(
        cls, pairs: NodeSymbolPairs, tree: ContextTree, num_buckets: int
    ) -> Self:
        """Deduplicate trunk pairs and assign them to the first `num_buckets` buckets."""
        bucket_ids = tree.buckets(pairs, num_buckets)
        unique_indices, inverse = arrays.distinct(pairs.hashes(), bucket_ids)
        pairs = pairs.take(unique_indices)
        return cls(bucket_ids[unique_indices], [pairs.symbols, pairs.nodes], inverse)

    def sent(
        self, route: exchange.ShuffleRoute, chunk_id: int, *counts: np.ndarray
    ) -> pa.Table:
        """Pack the entries as one chunk's messages, zero-filling any missing `route` keys."""
        padding = [
            np.zeros(len(self.buckets), dtype)
            for dtype in route.keys[len(self.columns) :]
        ]
        return route.send(chunk_id, self.buckets, *self.columns, *padding, *counts)


@dataclass(frozen=True)
class _TokenContexts:
    """The `symbols` of texts of the given `lengths`, and the deepest trunk `nodes` preceding them.

    `room` is the number of earlier symbols that can extend each context. If it is positive, `twigs`
    identifies the context's subtree. `windows` holds the hash of the window ending at each token;
    tokens with equal hashes have the same n-gram.
    """

    lengths: np.ndarray
    symbols: np.ndarray
    nodes: np.ndarray
    room: np.ndarray
    twigs: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _BucketLayout:
    """Partitioning scheme: trunk pairs use the first `buckets` buckets, n-grams as many again."""

    tree: ContextTree
    buckets: int
    max_depth: int

    def tokens(self, chunk: pa.Table) -> _TokenContexts:
        """Tokenize a chunk's texts and resolve each token's context."""
        return _TokenContexts(
            *map(np.concatenate, zip(*map(self._walked, chunk["text"].chunks)))
        )

    def _walked(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, lengths = build_token_stream(texts)
        symbols = self.tree.symbols(tokens)
        nodes = self.tree.walk(symbols)
        depths = self.tree.depths[nodes]
        remaining_depth = np.full(
            len(nodes), self.max_depth, np.min_scalar_type(self.max_depth)
        )
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        for position in range(self.max_depth - 1):
            remaining_depth[starts[lengths > position] + position] = position + 1
        remaining_depth -= depths.astype(remaining_depth.dtype)
        preceding_symbols = symbols.take(
            np.arange(-1, len(nodes) - 1) - depths, mode="wrap"
        )
        window_hashes = arrays.trailing_hashes(tokens, self.max_depth + 1)
        subtree_hashes = twigs.twig_hashes(nodes, preceding_symbols)
        return (
            lengths,
            symbols,
            nodes.astype(np.int32),
            remaining_depth,
            subtree_hashes,
            window_hashes,
        )

    def twig_buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Map each subtree hash to its bucket, preserving hash order."""
        assign_buckets = partial(arrays.dealt, count=self.buckets)
        return self.buckets + arrays.apply_blockwise(
            np.min_scalar_type(2 * self.buckets), assign_buckets, hashes
        )

    def grams(
        self, tokens: _TokenContexts, token_indices: np.ndarray
    ) -> _BucketedEntries:
        """Return the distinct n-grams at `token_indices`, whose contexts extend past the trunk."""
        unique_indices, inverse = arrays.grouped(tokens.windows[token_indices])
        selected = token_indices[unique_indices]
        bucket_ids = self.twig_buckets(tokens.twigs[selected])
        # Read in text order and scatter afterwards to avoid most cache misses.
        positions = arrays.stable_sort_positions(bucket_ids)
        columns = [
            np.empty(len(selected), dtype) for dtype in NGrams.types(self.max_depth)
        ]
        for block in arrays.blocks(len(selected)):
            for column, values in zip(columns, self._spelled(tokens, selected[block])):
                column[positions[block]] = values
        return _BucketedEntries(
            arrays.scatter(bucket_ids, positions), columns, positions.take(inverse)
        )

    def _spelled(
        self, tokens: _TokenContexts, token_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        nodes = tokens.nodes[token_indices]
        remaining_depth = tokens.room[token_indices]
        preceding_indices = token_indices - self.tree.depths.take(nodes) - 1
        yield from (tokens.symbols[token_indices], nodes)
        for step in range(self.max_depth):
            yield tokens.symbols.take(preceding_indices - step, mode="wrap") * (
                remaining_depth > step
            )


def _count_entries(
    layout: _BucketLayout,
    route: exchange.ShuffleRoute,
    growth: TreeGrowthConfig,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield count messages for the `wanted` buckets, which must cover all trunk buckets or none."""
    # Use one sender id per task so that a relay's partial sums do not depend on row order.
    sender_id = (
        int(arrays.mix64(np.array([TaskContext.get().partitionId()]))[0])
        % route.buckets
    )

    def pack_counts(entries: _BucketedEntries) -> list[pa.RecordBatch]:
        return entries.sent(route, sender_id, np.bincount(entries.which)).to_batches()

    def count_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        tokens = layout.tokens(chunk)
        if wanted.start < layout.buckets:
            pairs = NodeSymbolPairs(tokens.symbols, tokens.nodes)
            yield from pack_counts(
                _BucketedEntries.of_pairs(pairs, layout.tree, layout.buckets)
            )
        bucket_ids = layout.twig_buckets(tokens.twigs)
        in_pass = (
            (tokens.room > 0)
            & (bucket_ids >= wanted.start)
            & (bucket_ids < wanted.stop)
        )
        yield from pack_counts(layout.grams(tokens, np.flatnonzero(in_pass)))

    for chunk in _iter_chunks(batches, growth.chunk_bytes):
        yield from count_chunk(chunk)


def _merge_counts(
    num_buckets: int, growth: TreeGrowthConfig, messages: pa.Table
) -> pa.Table:
    """Aggregate a bucket's pairs, or its frequent-context n-grams with a leading `recurring` flag."""
    _prepare_worker()
    *columns, counts = exchange.unpack_messages(
        messages, *NGrams.types(growth.max_depth), np.int64
    )
    bucket_id = messages["bucket"][0].as_py()
    if bucket_id < num_buckets:
        hashes = NodeSymbolPairs(*columns[:2]).hashes()
        unique_indices, inverse = arrays.grouped(hashes)
        order = arrays.distinct(hashes[unique_indices])[0]
        columns = [column[unique_indices][order] for column in columns[:2]]
        totals = np.bincount(inverse, counts).astype(np.int64)[order]
    else:
        ngrams, totals = twigs.aggregate_frequent_contexts(
            NGrams(columns), counts, growth.min_count
        )
        columns = [twigs.recurring(ngrams, totals), *ngrams.columns]
    return exchange.pack_messages(0, np.full(len(totals), bucket_id), *columns, totals)


def _aggregate_by_node(
    tree: ContextTree,
    counts: DataFrame,
    compute_metrics: Callable[[BucketCounts], tuple[np.ndarray, np.ndarray]],
    sql_types: list[str],
) -> list[np.ndarray]:
    """Apply `compute_metrics` to each bucket and return the nodes and their sums as `sql_types`."""
    names = [f"measure_{index}" for index in range(len(sql_types))]

    def compute_partition_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for message in exchange.iter_messages(batches):
            *pairs, pair_counts = exchange.unpack_messages(
                message, *_PAIR_DTYPES, np.int64
            )
            nodes, metrics = compute_metrics(
                BucketCounts(tree, NodeSymbolPairs(*pairs), pair_counts)
            )
            yield pa.record_batch([nodes, *metrics], ["node", *names])

    schema = ", ".join(["node long", *map(" ".join, zip(names, sql_types))])
    totals = (
        counts.mapInArrow(compute_partition_metrics, schema)
        .groupBy("node")
        .sum(*names)
        .toArrow()
    )
    return [column.to_numpy() for column in totals.columns]


def _with_counts(tree: ContextTree, counts: DataFrame) -> ContextTree:
    """Return `tree` with its exact node counts and vocabulary size."""

    def count_nodes(bucket: BucketCounts) -> tuple[np.ndarray, np.ndarray]:
        node_counts = np.bincount(bucket.pairs.nodes, bucket.counts)
        nodes = np.flatnonzero(node_counts)
        metrics = np.zeros((2, len(nodes)), np.int64)
        metrics[0], metrics[1, 0] = node_counts[nodes], bucket.rare_symbols()
        return nodes, metrics

    nodes, node_counts, rare_symbols = _aggregate_by_node(
        tree, counts, count_nodes, ["long", "long"]
    )
    return tree.counted(nodes, node_counts, int(rare_symbols.sum()))


def _select_trunk_contexts(
    tree: ContextTree, counts: DataFrame, depth: int, growth: TreeGrowthConfig
) -> ContextTree:
    """Return `tree` with the best weight for each context at `depth` passing the divergence test."""
    compute_gains = partial(BucketCounts.gains, depth=depth)
    nodes, *gains = _aggregate_by_node(
        tree, counts, compute_gains, ["double"] * len(INTERPOLATION_WEIGHTS)
    )
    weights = tree.weights.copy()
    weights[nodes] = growth.weights(np.array(gains), tree.counts[nodes])
    return replace(tree, weights=weights)


def _select_subtree_contexts(
    tree: ContextTree,
    counts: DataFrame,
    candidates: DataFrame,
    num_buckets: int,
    growth: TreeGrowthConfig,
) -> DataFrame:
    """Return the candidate subtree contexts that pass the divergence test, by bucket, with the
    fingerprints of their subtrees as a side output.

    Each subtree bucket looks up the trunk-only probabilities in `counts`.
    """
    route = exchange.ShuffleRoute(
        num_buckets, growth.fan_out, keys=_PAIR_DTYPES, answers=[np.float64]
    )

    def get_recurring_pairs(
        recurring: np.ndarray, symbols: np.ndarray, nodes: np.ndarray
    ) -> _BucketedEntries:
        pairs = NodeSymbolPairs(symbols, nodes).take(np.flatnonzero(recurring))
        return _BucketedEntries.of_pairs(pairs, tree, num_buckets)

    def build_requests(chunk: pa.Table) -> pa.Table:
        pairs = get_recurring_pairs(
            *exchange.unpack_messages(chunk, bool, *_PAIR_DTYPES)
        )
        return pairs.sent(route, chunk["chunk"][0].as_py())

    def predict(requests: pa.Table, stored_counts: pa.Table) -> pa.Table:
        bucket, requested = _merge_requested_pairs(tree, requests, stored_counts)
        probs = bucket.probabilities(tree.depth, left_out=1, first=requested.start)
        return exchange.pack_responses(requests, probs)

    def serve_requests(requests: DataFrame) -> DataFrame:
        by_bucket = requests.groupBy("bucket").cogroup(counts.groupBy("bucket"))
        return by_bucket.applyInArrow(
            lambda wanted, stored_counts: predict(wanted, stored_counts),
            exchange.MESSAGE_SCHEMA,
        )

    def prune_contexts(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        dtypes = bool, *NGrams.types(growth.max_depth), np.int64
        recurring, *columns, ngram_counts = exchange.unpack_messages(chunk, *dtypes)
        pairs = get_recurring_pairs(recurring, *columns[:2])
        trunk_probs = np.ones(len(ngram_counts))
        trunk_probs[recurring] = exchange.unpack_messages(responses, np.float64)[0][
            pairs.which
        ]
        retained, subtree_hashes = twigs.select_retained_contexts(
            NGrams(columns), ngram_counts, trunk_probs, growth.weights
        )
        contexts = exchange.pack_messages(
            0, np.full(len(retained[0]), chunk["bucket"][0].as_py()), *retained
        )
        fingerprints = exchange.pack_messages(
            0,
            np.full(len(subtree_hashes), _FINGERPRINT_BUCKET),
            subtree_hashes.astype(np.uint32),
        )
        return pa.concat_tables([contexts, fingerprints])

    chunks = candidates.withColumn("chunk", col("bucket") - num_buckets).repartition(
        "chunk"
    )
    return exchange.scatter_gather(
        chunks,
        route,
        build_requests,
        serve_requests,
        prune_contexts,
        exchange.MESSAGE_SCHEMA,
    )


def _run_scoring_pass(
    texts: DataFrame,
    model: SuffixTreeModel,
    num_replicas: int,
    chunk_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Score texts in one scan without shuffling them. Chunk metadata maps tokens to responses."""
    num_buckets = model.buckets
    layout = _BucketLayout(model.tree, model.buckets, model.max_depth)
    route = exchange.ShuffleRoute(
        2 * num_buckets,
        fan_out,
        keys=NGrams.types(model.max_depth),
        answers=_RESPONSE_DTYPES,
    )
    schema = StructType.fromDDL(
        f"{exchange.MESSAGE_SCHEMA}, needs array<binary>, n_tokens array<long>"
    )
    schema = schema.add("doc_id", ArrayType(texts.schema["doc_id"].dataType))
    # Materialize requests and metadata together so they stay consistent if a retry reorders rows.
    messages = stored(
        texts.mapInArrow(
            partial(_build_lookup_requests, layout, model.sieve, route, chunk_bytes),
            schema,
        )
    )
    is_metadata = col("bucket") == _FINGERPRINT_BUCKET
    requests = messages.filter(~is_metadata).drop("needs", "n_tokens", "doc_id")
    chunk_metadata = messages.filter(is_metadata).select(
        "chunk", col("needs").alias("columns"), "n_tokens", "doc_id"
    )

    routed_requests = route.deliver(requests)
    model_df = model.counts.union(model.twigs)
    keys = ["bucket"]
    if num_replicas > 1:
        replica_ids = sequence(lit(0).cast("long"), lit(num_replicas - 1))
        routed_requests = routed_requests.withColumn(
            "copy", pmod(xxhash64("chunk"), lit(num_replicas))
        )
        model_df = model_df.withColumn("copy", explode(replica_ids))
        keys = ["bucket", "copy"]
    by_bucket = routed_requests.groupBy(*keys).cogroup(model_df.groupBy(*keys))
    bucket_responses = by_bucket.applyInArrow(
        lambda key, wanted, model_shard: _serve_lookup_requests(
            layout, key[0].as_py(), wanted, model_shard
        ),
        exchange.MESSAGE_SCHEMA,
    )

    score_schema = "n_tokens long, n_known long, n_in_context long, base_score double, score double"
    by_chunk = chunk_metadata.groupBy("chunk").cogroup(
        route.bring_back(requests, bucket_responses).groupBy("chunk")
    )
    return by_chunk.applyInArrow(
        lambda metadata, responses: _aggregate_scores(
            layout.tree, metadata, responses.sort_by("bucket")
        ),
        f"{texts.select('doc_id').schema.toDDL()}, {score_schema}",
    )


def _build_lookup_requests(
    layout: _BucketLayout,
    sieve: BloomFilter,
    route: exchange.ShuffleRoute,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's requests and metadata: every token's pair and n-gram index (0 if none)."""
    tree, states = layout.tree, layout.tree.states()

    def build_chunk_requests(chunk_id: int, chunk: pa.Table) -> pa.Table:
        tokens = layout.tokens(chunk)
        pairs = _BucketedEntries.of_pairs(
            NodeSymbolPairs(tokens.symbols, states[tokens.nodes]), tree, layout.buckets
        )
        subtree_tokens = np.flatnonzero((tokens.room > 0) & sieve.passes(tokens.twigs))
        ngrams = layout.grams(tokens, subtree_tokens)
        requests = [entries.sent(route, chunk_id) for entries in (pairs, ngrams)]

        response_indices = np.zeros((2, len(pairs.which)), np.uint32)
        response_indices[0], response_indices[1][subtree_tokens] = (
            pairs.which,
            len(pairs.buckets) + ngrams.which,
        )
        # Store each of the eight bytes in its own column for faster compression.
        byte_planes = [
            (row >> shift).astype(np.uint8)
            for row in response_indices
            for shift in _BYTE_SHIFTS
        ]
        metadata = exchange.pack_messages(
            chunk_id,
            np.full(len(pairs.which), _FINGERPRINT_BUCKET, np.int8),
            *byte_planes,
        )
        metadata = metadata.rename_columns({"columns": "needs"})
        doc_columns = {
            "n_tokens": pa.array(tokens.lengths),
            "doc_id": chunk["doc_id"].combine_chunks(),
        }
        for name, values in doc_columns.items():
            metadata = metadata.append_column(
                name, pa.ListArray.from_arrays([0, len(chunk)], values)
            )
        return pa.concat_tables([*requests, metadata], promote_options="default")

    for chunk_index, chunk in enumerate(_iter_chunks(batches, chunk_bytes)):
        yield from build_chunk_requests(
            chunk_index << 32 | TaskContext.get().partitionId(), chunk
        ).to_batches()


def _merge_requested_pairs(
    tree: ContextTree, requests: pa.Table, stored_counts: pa.Table
) -> tuple[BucketCounts, slice]:
    """Return a bucket's counts with the requested pairs appended, and the slice they occupy."""
    *stored_pairs, pair_counts = exchange.unpack_messages(
        stored_counts, *_PAIR_DTYPES, np.int64
    )
    requested = exchange.unpack_messages(requests, *_PAIR_DTYPES)
    pairs = NodeSymbolPairs(*map(np.append, stored_pairs, requested))
    counts = np.append(pair_counts, np.zeros(len(requested[0])))
    return BucketCounts(tree, pairs, counts), slice(len(pair_counts), None)


def _serve_lookup_requests(
    layout: _BucketLayout, bucket_id: int, requests: pa.Table, model_shard: pa.Table
) -> pa.Table:
    _prepare_worker()
    if bucket_id < layout.buckets:
        counts, requested = _merge_requested_pairs(layout.tree, requests, model_shard)
        probs = counts.probabilities(layout.tree.depth, first=requested.start)
        responses = (
            probs,
            counts.symbol_counts[requested],
            counts.pairs.nodes[requested] == 0,
        )
    else:
        ngrams = NGrams(
            exchange.unpack_messages(requests, *NGrams.types(layout.max_depth))
        )
        retained = exchange.unpack_messages(model_shard, bool, np.uint64, np.float64)
        probs, backoff_weights = twigs.compute_mixture_probabilities(ngrams, *retained)
        responses = probs, np.zeros_like(probs), backoff_weights
    return exchange.pack_responses(
        requests,
        *(column.astype(dtype) for column, dtype in zip(responses, _RESPONSE_DTYPES)),
    )


def _aggregate_scores(
    tree: ContextTree, metadata: pa.Table, responses: pa.Table
) -> pa.Table:
    byte_planes = exchange.unpack_messages(metadata, *[np.uint8] * 8)
    response_probs, counts, backoff_weights = exchange.unpack_messages(
        responses, *_RESPONSE_DTYPES
    )
    uses_context = backoff_weights < 1

    def score_slice(offsets: np.ndarray) -> pa.Table:
        shifted_bytes = [
            plane[offsets[0] : offsets[-1]].astype(np.uint32) << shift
            for plane, shift in zip(byte_planes, 2 * _BYTE_SHIFTS)
        ]
        trunk_indices = sum(shifted_bytes[:4]).astype(int)
        ngram_indices = sum(shifted_bytes[4:])
        subtree_tokens = np.flatnonzero(ngram_indices > 0)
        subtree_indices = ngram_indices.take(subtree_tokens).astype(int)
        probs = response_probs.take(trunk_indices).astype(float)
        symbol_counts = counts.take(trunk_indices)
        in_context = uses_context.take(trunk_indices)
        trunk_weights = backoff_weights.take(subtree_indices)
        probs[subtree_tokens] = response_probs.take(
            subtree_indices
        ) + trunk_weights * probs.take(subtree_tokens)
        in_context[subtree_tokens] |= trunk_weights < 1
        token_metrics = {
            "n_known": (symbol_counts > 0).astype(np.int64),
            "n_in_context": in_context.astype(np.int64),
            "base_score": np.log10(
                (symbol_counts + 1) / (tree.counts[0] + tree.vocabulary_size + 1)
            ),
            "score": np.log10(probs),
        }
        starts = offsets[:-1] - offsets[0]
        return pa.table(
            {
                name: np.add.reduceat(values, starts)
                for name, values in token_metrics.items()
            }
        )

    doc_ids, lengths = (metadata[name][0].values for name in ("doc_id", "n_tokens"))
    offsets = arrays.lengths_to_offsets(lengths.to_numpy())
    boundaries = [
        *np.flatnonzero(arrays.run_start_mask(offsets[:-1] // _SLICE_TOKENS)),
        len(lengths),
    ]
    totals = pa.concat_tables(
        score_slice(offsets[start : end + 1]) for start, end in pairwise(boundaries)
    )
    return (
        totals.combine_chunks()
        .add_column(0, "n_tokens", lengths)
        .add_column(0, "doc_id", doc_ids)
    )
