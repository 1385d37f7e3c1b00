"""Build and multiply blocks of the document-by-n-gram incidence matrix."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from courtledger.llm import arrays
from courtledger.llm.words import Texts, split_words

# Use dense multiplication for columns that contribute to more than one in this many output cells.
_DENSE_THRESHOLD = 1024
_PANEL_COLUMNS = 2048
_PAIRS_AT_ONCE = 2**21


@dataclass(frozen=True)
class IncidenceMatrix:
    """A row-major sparse matrix. Row `t` has a text's `sizes[t]` sorted, distinct n-gram hashes."""

    sizes: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> Self:
        """Build from n-grams of `width` words. A shorter text with any words yields one n-gram."""
        words = split_words(texts)
        word_counts, padding = words.counts(), width - 1
        padded = np.zeros(len(words.starts) + padding * len(word_counts), np.uint64)
        text_starts = words.offsets[:-1] + padding * np.arange(len(word_counts))
        padded[arrays.concat_ranges(text_starts, word_counts)] = words.hashes()
        window_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        ngrams = arrays.window_hashes(
            padded, arrays.concat_ranges(text_starts, window_counts), width
        )

        for start, end in pairwise(arrays.lengths_to_offsets(window_counts).tolist()):
            ngrams[start:end].sort()
        rows = arrays.parent_indices(window_counts)
        distinct = arrays.run_start_mask(rows, ngrams)
        return cls(
            np.bincount(rows[distinct], minlength=len(word_counts)), ngrams[distinct]
        )

    def take(self, rows: np.ndarray) -> Self:
        """Return the submatrix for the given row indices."""
        entries = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.sizes)[rows], self.sizes[rows]
        )
        return type(self)(self.sizes[rows], self.grams[entries])


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute `left @ right.T`, the number of n-grams shared by each pair of rows."""
    ngrams, columns = np.unique(
        np.concatenate((left.grams, right.grams)), return_inverse=True
    )
    left_csc = _ColumnMajorMatrix.of(left, columns[: len(left.grams)], len(ngrams))
    right_csc = _ColumnMajorMatrix.of(right, columns[len(left.grams) :], len(ngrams))
    product = np.zeros((left_csc.height, right_csc.height), np.int64)
    pair_counts = left_csc.counts * right_csc.counts

    is_dense = pair_counts * _DENSE_THRESHOLD > product.size
    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel = dense_columns[start : start + _PANEL_COLUMNS]
        product += (left_csc.panel(panel) @ right_csc.panel(panel).T).astype(np.int64)

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    batch_ids = np.cumsum(pair_counts[sparse_columns]) // _PAIRS_AT_ONCE
    for batch in np.split(sparse_columns, np.flatnonzero(np.diff(batch_ids)) + 1):
        entry_columns = np.repeat(batch, left_csc.counts[batch])
        row_offsets = (
            np.repeat(left_csc.rows_in(batch), right_csc.counts[entry_columns])
            * right_csc.height
        )
        np.add.at(
            product.reshape(-1), row_offsets + right_csc.rows_in(entry_columns), 1
        )
    return product


def find_component_roots(
    num_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the lowest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[first] != roots[second]).any():
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


@dataclass(frozen=True)
class _ColumnMajorMatrix:
    height: int
    counts: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, matrix: IncidenceMatrix, columns: np.ndarray, num_columns: int) -> Self:
        counts = np.bincount(columns, minlength=num_columns)
        rows = arrays.parent_indices(matrix.sizes)[np.argsort(columns)]
        return cls(len(matrix.sizes), counts, arrays.lengths_to_offsets(counts), rows)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[
            arrays.concat_ranges(self.offsets[columns], self.counts[columns])
        ]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.rows_in(columns), arrays.parent_indices(self.counts[columns])] = 1
        return dense
