"""Per-bucket counting, pruning and scoring of the suffix tree contexts below the trunk.

A *twig* is the subtree rooted at a context that extends a trunk node by one token. It is too
infrequent for the trunk, so a single bucket holds the whole subtree and all of its outcomes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd

from courtledger.llm import arrays
from courtledger.llm.context_tree import log_likelihood_gains

# Enough sort slots that subtrees in the same bucket rarely collide.
_SUBTREE_SLOTS = 2**20


def twig_hashes(nodes: np.ndarray, older: np.ndarray) -> np.ndarray:
    """Hash the subtree roots formed by extending the trunk `nodes` with the `older` symbols."""
    return arrays.mix64(arrays.spread(nodes) ^ older)


@dataclass(frozen=True)
class NGrams:
    """N-grams stored as `columns`: the target symbol, the deepest trunk node matching its context,
    and the older context symbols, most recent first and zero-padded past the end of the context.
    """

    columns: list[np.ndarray]

    @staticmethod
    def types(max_depth: int) -> list[type]:
        """Return the column dtypes."""
        return [np.uint64, np.int32, *[np.uint64] * max_depth]

    def take(self, chosen: np.ndarray | slice) -> Self:
        """Return the n-grams selected by `chosen`."""
        return type(self)([column[chosen] for column in self.columns])

    def twigs(self) -> np.ndarray:
        """Return the subtree hash of each n-gram."""
        return arrays.apply_blockwise(np.uint64, twig_hashes, *self.columns[1:3])

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and context hashes of the n-grams at each depth below the trunk."""
        _, nodes, *older = self.columns
        indices = np.arange(len(nodes))
        contexts = arrays.spread(nodes)
        for symbols in older:
            active = np.flatnonzero(symbols[indices] > 0)
            indices = indices[active]
            contexts = arrays.mix64(contexts[active] ^ symbols[indices])
            yield indices, contexts

    def outcomes(self, indices: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Hash the (context, target symbol) pair of each n-gram at `indices`."""
        return arrays.spread(~contexts ^ self.columns[0][indices])


def aggregate_frequent_contexts(
    ngrams: NGrams, counts: np.ndarray, min_count: int
) -> tuple[NGrams, np.ndarray]:
    """Sum the `counts` of complete subtrees by the longest context seen at least `min_count` times."""
    symbols, nodes, *older = ngrams.columns
    longest_contexts = ngrams.twigs()
    depths = np.ones(len(nodes), np.min_scalar_type(len(older)))
    indices = eligible = np.flatnonzero(
        arrays.sum_by_hash(longest_contexts, counts) >= min_count
    )
    subtree_slots = arrays.dealt(longest_contexts[eligible], _SUBTREE_SLOTS).astype(
        np.int32
    )
    for depth, column in enumerate(older[1:], start=2):
        indices = indices.compress((column > 0)[indices])
        hashes = arrays.apply_blockwise(
            np.uint64, partial(_extended, longest_contexts, column), indices
        )
        frequent = np.flatnonzero(
            arrays.sum_by_hash(hashes, counts[indices]) >= min_count
        )
        indices = indices[frequent]
        longest_contexts[indices], depths[indices] = hashes[frequent], depth
        del hashes, frequent
    # Keep each subtree's n-grams contiguous to reduce the message size.
    unique_indices, group_ids = arrays.distinct(
        arrays.spread((longest_contexts ^ symbols)[eligible]), subtree_slots
    )
    totals = np.bincount(group_ids, counts[eligible]).astype(np.int64)
    selected = eligible[unique_indices]
    depths = depths[selected]
    truncated = [np.zeros(len(selected), column.dtype) for column in older]
    for depth, column in enumerate(older):
        active = np.flatnonzero(depths > depth)
        truncated[depth][active] = column.take(selected[active])
    return NGrams([symbols.take(selected), nodes.take(selected), *truncated]), totals


def _extended(
    contexts: np.ndarray, older: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    return arrays.mix64(contexts[chosen] ^ older[chosen])


def recurring(ngrams: NGrams, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams whose target symbol occurs more than once in their subtree.

    The rest have zero leave-one-out probability in the subtree, regardless of what they inherit.
    """
    return arrays.sum_by_hash(ngrams.twigs() ^ ngrams.columns[0], counts) > 1


def select_retained_contexts(
    ngrams: NGrams,
    counts: np.ndarray,
    trunk_probs: np.ndarray,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return retained contexts' weights and their outcomes' relative frequencies as sorted
    `is_outcome`, hash and value columns, plus the hashes of the subtrees containing those contexts.

    `trunk_probs` is each n-gram's leave-one-out probability under the trunk. `weight_fn` computes
    context weights from their log-likelihood gains and counts.
    """
    smoothed, retained_rows, keys, values = trunk_probs.copy(), [], [], []
    for indices, context_hashes in ngrams.levels():
        outcome_hashes = ngrams.outcomes(indices, context_hashes)
        (context_rows, context_ids), (outcome_rows, outcome_ids) = map(
            arrays.grouped, (context_hashes, outcome_hashes)
        )
        level_counts = counts[indices]
        context_counts = np.bincount(context_ids, level_counts)
        outcome_counts = np.bincount(outcome_ids, level_counts)
        loo_probs = (outcome_counts[outcome_ids] - 1) / (
            context_counts[context_ids] - 1
        )
        weights = weight_fn(
            log_likelihood_gains(
                context_ids, level_counts, loo_probs / smoothed[indices]
            ),
            context_counts,
        )
        smoothed[indices] += weights[context_ids] * (loo_probs - smoothed[indices])

        outcome_context_ids = context_ids[outcome_rows]
        is_retained = weights > 0
        retained_outcomes = np.flatnonzero(is_retained[outcome_context_ids])
        keys += [
            context_hashes[context_rows[is_retained]],
            outcome_hashes[outcome_rows[retained_outcomes]],
        ]
        values += [
            weights[is_retained],
            outcome_counts[retained_outcomes]
            / context_counts[outcome_context_ids[retained_outcomes]],
        ]
        retained_rows.append(indices[context_rows[is_retained]])
    is_outcome = arrays.parent_indices(np.array(list(map(len, keys)))) % 2 == 1
    keys, values, retained_rows = map(np.concatenate, (keys, values, retained_rows))
    unique_indices = arrays.distinct(keys, is_outcome)[0]
    columns = [column.take(unique_indices) for column in (is_outcome, keys, values)]
    return columns, np.unique(ngrams.take(retained_rows).twigs())


def compute_mixture_probabilities(
    ngrams: NGrams, is_outcome: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's probability from retained contexts, and the trunk's mixture weight."""
    num_contexts = np.count_nonzero(~is_outcome)
    # Missing contexts get index -1, which selects the appended zero weight.
    context_index = pd.Index(keys[:num_contexts])
    context_weights = np.append(values[:num_contexts], 0)
    lookup_outcome_probs = arrays.build_hash_lookup(
        keys[num_contexts:], values[num_contexts:]
    )
    subtree_probs = np.zeros(len(ngrams.columns[0]))
    trunk_weights = np.ones(len(ngrams.columns[0]))
    for block in arrays.blocks(len(subtree_probs)):
        for indices, contexts in ngrams.take(block).levels():
            weights = context_weights[context_index.get_indexer(contexts)]
            matched = np.flatnonzero(weights > 0)
            indices = block.start + indices[matched]
            weights = weights[matched]
            outcome_probs = lookup_outcome_probs(
                ngrams.outcomes(indices, contexts[matched])
            )
            subtree_probs[indices] += weights * (outcome_probs - subtree_probs[indices])
            trunk_weights[indices] *= 1 - weights
    return subtree_probs, trunk_weights
