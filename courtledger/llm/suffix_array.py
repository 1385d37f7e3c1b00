"""Suffix array construction and repeated substring detection over a token stream."""

import numpy as np

from courtledger.llm.arrays import run_start_mask, count_pairs


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling.

    Also return a mask, in sorted order, of suffixes that share fewer than `depth` leading tokens
    with their predecessor. A deeper sort would change neither the mask nor the groups it delimits.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        is_new_prefix = run_start_mask(keys[suffixes])
        if prefix_length >= depth:
            return suffixes, is_new_prefix
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = np.cumsum(is_new_prefix)
        keys = ranks[: len(tokens)] << 32 | ranks[step:]
        prefix_length = prefix_length + step


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the page count for each distinct substring of `length` tokens.

    `page_ids` holds the page of each position, or -1 where no substring may start. A longer repeat
    appears as a chain of overlapping substrings of this length.
    """
    suffixes, is_new_prefix = build_suffix_array(tokens, length)
    is_valid_start = page_ids[suffixes] >= 0
    suffixes = suffixes[is_valid_start]
    group_ids = np.cumsum(is_new_prefix)[is_valid_start]
    is_group_start = run_start_mask(group_ids)
    pair_group_ids = count_pairs(group_ids, page_ids[suffixes])[0]
    return (
        suffixes[is_group_start],
        np.bincount(pair_group_ids)[group_ids[is_group_start]],
    )
