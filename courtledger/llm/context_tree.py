"""The structure of a probabilistic suffix tree, and probability estimation per bucket of counts.

A node is a context: the tokens just before a position. Its parent is the same context without its
oldest token, and node 0, the root, is the empty context. The tree stores a few values per node.
The next-token counts for each context are stored in a distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

from courtledger.llm import arrays
from courtledger.llm.words import Texts, split_words

# End-of-text token, which also serves as the context of a text's first word.
END_TOKEN = np.uint64(0)

# Candidate weights for a context's own counts in its smoothed distribution.
INTERPOLATION_WEIGHTS = np.array([0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 0.95])

_RARE_TOKEN_FLAG = np.uint64(2**63)


def build_token_stream(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes with an `END_TOKEN` after each text, and the token count per text."""
    words = split_words(texts)
    return np.insert(words.hashes(), words.offsets[1:], END_TOKEN), words.counts() + 1


def find_frequent_contexts(
    tokens: np.ndarray, min_count: float, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, for each depth from 1, the contexts that occur at least `min_count` times.

    Each result holds the contexts' parent hashes, oldest tokens and counts.
    """
    active = np.arange(len(tokens))
    parents = np.zeros_like(tokens)
    for depth in range(1, max_depth + 1):
        oldest = np.roll(tokens, depth)[active]
        contexts = arrays.mix64(parents ^ oldest)
        representatives = arrays.representative_indices(contexts)
        counts = np.bincount(representatives)
        meets_min_count = counts >= max(min_count, 1)
        frequent_indices = np.flatnonzero(meets_min_count)
        yield parents[frequent_indices], oldest[frequent_indices], counts[
            frequent_indices
        ]

        is_frequent = np.zeros(len(tokens), bool)
        is_frequent[active] = meets_min_count[representatives]
        # A context can be frequent only if it is also frequent without its newest token.
        extendable = np.flatnonzero(
            (is_frequent & np.roll(is_frequent, 1))[active] & (oldest != END_TOKEN)
        )
        active = active[extendable]
        parents = contexts[extendable]


def log_likelihood_gains(
    contexts: np.ndarray, counts: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return each context's log-likelihood gain over its parent for all `INTERPOLATION_WEIGHTS`.

    `contexts` are zero-based ids, with observation `counts` and child/parent likelihood `ratios`.
    """
    # Most observations are singletons, which all incur the same loss.
    gains = np.outer(
        np.log1p(-INTERPOLATION_WEIGHTS), np.bincount(contexts, counts * (ratios == 0))
    )
    nonzero = np.flatnonzero(ratios > 0)
    contexts = contexts[nonzero]
    counts = counts[nonzero]
    excess = ratios[nonzero] - 1
    for gain, weight in zip(gains, INTERPOLATION_WEIGHTS):
        gain += np.bincount(contexts, counts * np.log1p(weight * excess), len(gain))
    return gains


@dataclass(frozen=True)
class NodeSymbolPairs:
    """Pairs of a context node and the symbol that follows it."""

    symbols: np.ndarray
    nodes: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return a copy of the pairs at `indices`."""
        return type(self)(
            self.symbols.take(indices), self.nodes.take(indices).astype(np.int32)
        )

    def hashes(self) -> np.ndarray:
        """Hash each pair. Pairs with the same symbol get nearby hashes, reducing payload size."""

        def hash_pairs(symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return arrays.spread(symbols) ^ nodes.astype(np.uint64) << 32

        return arrays.apply_blockwise(np.uint64, hash_pairs, self.symbols, self.nodes)


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree ordered by depth: the root, one node per `frequent` token, then longer contexts.

    A frequent token's *symbol* is its node id; any other token's is its hash. Node `n` extends
    `parents[n]` by the symbol `oldest[n]` and was observed `counts[n]` times. Its next-symbol
    distribution interpolates its own counts, weighted by `weights[n]`, with its parent's
    distribution, so a pruned context has weight 0. The root uses the add-one unigram distribution.
    """

    vocabulary_size: int
    frequent: np.ndarray
    parents: np.ndarray
    oldest: np.ndarray
    depths: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def planted(
        cls, depths: np.ndarray, parents: np.ndarray, oldest: np.ndarray
    ) -> Self:
        """Build a tree with zero counts from `find_frequent_contexts` results sorted by depth."""
        frequent = oldest[depths == 1]
        num_nodes = len(depths) + 1
        parents = pd.Index(arrays.mix64(parents ^ oldest)).get_indexer(parents) + 1
        oldest = pd.Index(frequent).get_indexer(oldest) + 1
        columns = (np.append(0, column) for column in (parents, oldest, depths))
        return cls(
            len(frequent),
            frequent,
            *columns,
            np.zeros(num_nodes, np.int64),
            np.zeros(num_nodes)
        )

    def counted(
        self, nodes: np.ndarray, match_counts: np.ndarray, num_rare_symbols: int
    ) -> Self:
        """Return a copy with counts rolled up from the deepest-match counts of `nodes`."""
        counts = np.zeros_like(self.counts)
        counts[nodes] = match_counts
        for depth in range(self.depth, 0, -1):
            level = np.flatnonzero(self.depths == depth)
            np.add.at(counts, self.parents[level], counts[level])
        return replace(
            self, counts=counts, vocabulary_size=len(self.frequent) + num_rare_symbols
        )

    @cached_property
    def _tokens(self) -> pd.Index:
        return pd.Index(self.frequent)

    @cached_property
    def _edges(self) -> pd.Index:
        return pd.Index(arrays.spread(self.parents << 32 | self.oldest))

    @cached_property
    def _extended(self) -> np.ndarray:
        """Mask of the non-root nodes that have children."""
        return (
            np.bincount(self.parents[self.depths > 1], minlength=len(self.depths)) > 0
        )

    @cached_property
    def _extending(self) -> np.ndarray:
        """Mask of the symbols that label an edge from a non-root node."""
        return np.bincount(self.oldest[self.depths > 1], minlength=len(self.depths)) > 0

    @property
    def depth(self) -> int:
        """The length of the longest context."""
        return int(self.depths[-1])

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol."""
        nodes = (self._tokens.get_indexer(tokens) + 1).astype(np.uint64)
        return np.where(nodes > 0, nodes, tokens | _RARE_TOKEN_FLAG)

    def walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the deepest node matching the context before each symbol."""
        # Rare symbols are negative when viewed as signed integers, and have no node.
        symbol_nodes = np.maximum(symbols.view(np.int64), 0)
        # The final END_TOKEN wraps around to become the start context of the first text.
        nodes = np.roll(symbol_nodes, 1)
        active = np.flatnonzero(
            self._extended.take(nodes) & np.roll(self._extending.take(symbol_nodes), 2)
        )
        for lag in range(2, self.depth + 1):
            edge_keys = nodes[active] << 32 | symbol_nodes.take(
                active - lag, mode="wrap"
            )
            children = self._edges.get_indexer(arrays.spread(edge_keys))
            matched = np.flatnonzero(children > 0)
            active = active[matched]
            nodes[active] = children[matched]
        return nodes

    def states(self) -> np.ndarray:
        """Return the longest unpruned suffix of each node."""
        states = np.arange(len(self.parents))
        for _ in range(self.depth):
            states = np.where(self.weights[states] > 0, states, self.parents[states])
        return states

    def ancestors(self, depth: int) -> np.ndarray:
        """Return each node's suffix of `depth` tokens, or the node itself if it is shorter."""
        nodes = np.arange(len(self.parents))
        for _ in range(self.depth - depth):
            nodes = np.where(self.depths[nodes] > depth, self.parents[nodes], nodes)
        return nodes

    def buckets(self, pairs: NodeSymbolPairs, count: int) -> np.ndarray:
        """Assign each pair to a bucket that co-locates all counts needed for its probability.

        A frequent symbol's total count is in the tree, so it is salted with the preceding token.
        """
        node_salts = self.ancestors(1).view(np.uint64) << 32

        def assign_buckets(symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            salt = node_salts.take(nodes) * (symbols < _RARE_TOKEN_FLAG)
            return arrays.dealt(arrays.mix64(symbols ^ salt), count)

        return arrays.apply_blockwise(
            np.min_scalar_type(count), assign_buckets, pairs.symbols, pairs.nodes
        )


@dataclass(frozen=True)
class BucketCounts:
    """Counts of the (deepest matching node, symbol) `pairs` in a bucket. Duplicates are summed."""

    tree: ContextTree
    pairs: NodeSymbolPairs
    counts: np.ndarray

    def at_depth(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Roll up pairs at least `depth` deep: return their indices, contexts and counts there."""
        indices = np.flatnonzero((self.tree.depths >= depth).take(self.pairs.nodes))
        contexts = self.tree.ancestors(depth).take(self.pairs.nodes[indices])
        hashes = NodeSymbolPairs(self.pairs.symbols[indices], contexts).hashes()
        return indices, contexts, arrays.sum_by_hash(hashes, self.counts[indices])

    def rare_symbols(self) -> int:
        """Count the distinct symbols that have no node. They occur in no other bucket."""
        return len(
            arrays.grouped(self.pairs.symbols[self.pairs.symbols >= _RARE_TOKEN_FLAG])[
                0
            ]
        )

    @cached_property
    def symbol_counts(self) -> np.ndarray:
        """The unigram count of each pair's symbol."""
        symbols = self.pairs.symbols
        counts = self.tree.counts[np.maximum(symbols.view(np.int64), 0)]
        rare = np.flatnonzero(symbols >= _RARE_TOKEN_FLAG)
        counts[rare] = arrays.sum_by_hash(symbols[rare], self.counts[rare])
        return counts

    def probabilities(
        self, depth: int, left_out: int = 0, first: int = 0
    ) -> np.ndarray:
        """Return the smoothed probability of each pair from index `first` on, using contexts up
        to `depth` and holding out `left_out` of the pair's observations.
        """
        tree = self.tree
        denominator = tree.counts[0] - left_out + tree.vocabulary_size + 1
        smoothed = (self.symbol_counts[first:] - left_out + 1) / denominator
        for level in range(1, depth + 1):
            indices, contexts, counts = self.at_depth(level)
            requested = slice(indices.searchsorted(first), None)
            indices = indices[requested] - first
            contexts = contexts[requested]
            counts = counts[requested]
            context_probs = (counts - left_out) / (tree.counts[contexts] - left_out)
            smoothed[indices] += tree.weights[contexts] * (
                context_probs - smoothed[indices]
            )
        return smoothed

    def gains(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts at `depth` and their log-likelihood gain over the parent, per weight.

        Uses leave-one-out estimates, so a sparse context gains nothing by overfitting to its own
        observations.
        """
        indices, contexts, counts = self.at_depth(depth)
        parent_probs = self.probabilities(depth - 1, left_out=1)[indices]
        context_probs = (counts - 1) / (self.tree.counts[contexts] - 1)
        context_ids, nodes = pd.factorize(contexts)
        return nodes, log_likelihood_gains(
            context_ids, self.counts[indices], context_probs / parent_probs
        )
