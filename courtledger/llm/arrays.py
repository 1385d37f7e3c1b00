"""Numpy idioms for the ragged lists, runs and hashes that the tasks work with."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The two multipliers of the SplitMix64 finaliser, and its odd increment.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ODD = np.uint64(0x9E3779B97F4A7C15)
# So many values stay in a processor's cache from one step to the next.
_BLOCK_SIZE = 2**14


def blocks(length: int) -> list[slice]:
    """At least one slice, and together `length` rows. A block's arrays stay in the cache."""
    return [
        slice(start, min(start + _BLOCK_SIZE, length))
        for start in range(0, length or 1, _BLOCK_SIZE)
    ]


def apply_blockwise(
    kind: DTypeLike, step: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """`step(*columns)` as values of a `kind`, in `blocks`. It must treat each row on its own."""
    result = np.empty(len(columns[0]), kind)
    for block in blocks(len(result)):
        result[block] = step(*[column[block] for column in columns])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one to one into 64-bit hashes."""
    values = values.astype(np.uint64, copy=False) + _ODD
    for start in range(0, len(values), _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE]
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            block ^= block >> np.uint64(shift)
            block *= multiplier
        block ^= block >> np.uint64(31)
    return values


def spread(values: np.ndarray) -> np.ndarray:
    """Like `mixed` and several times cheaper, but only the high bits are scrambled."""
    return values.astype(np.uint64, copy=False) * _ODD


def trailing_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for the `width` consecutive `hashes` that end at each, with 0 before the first."""
    combined, older = hashes.copy(), hashes
    for step in range(1, width):
        older = spread(older[:-1])
        combined[step:] += older
    return combined


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One hash for the `width` consecutive `hashes` at each of `starts`."""
    combined = hashes[starts]
    for step in range(1, width):
        combined *= _ODD
        combined += hashes[step:][starts]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and then where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row of every run of rows that are equal in all `columns`."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def distinct(
    hashes: np.ndarray, parts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct hash, by ascending hash, and which of them each given one is.

    With `parts`, small numbers from 0, that is done within each part, one after the other.
    """
    # Sorting values is several times faster than argsort, so the positions ride in the low bits.
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = np.arange(len(hashes), dtype="u8")
    width = 0 if parts is None else int(parts.max(initial=0)).bit_length()
    for start in range(0, len(keys), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        keys[block] |= hashes[block] >> width & ~low
        if width:
            keys[block] |= parts[block].astype(np.uint64) << 64 - width
    keys.sort()
    order = (keys & low).view(np.int64)
    keys |= low
    hashes = hashes.take(order)
    first = run_start_mask(keys)

    # The few runs of hashes that differ in those bits alone are sorted again.
    tied = np.unique(keys[np.flatnonzero(run_start_mask(hashes) & ~first)])
    starts = keys.searchsorted(tied)
    runs = concat_ranges(starts, keys.searchsorted(tied, "right") - starts)
    settled = runs[np.lexsort((hashes[runs], keys[runs]))]
    order[runs], first[runs] = order[settled], first[runs] | run_start_mask(
        hashes[settled]
    )

    examples = order.take(np.flatnonzero(first))
    first[:1] = False
    which = hashes.view(np.int64)
    which[order] = np.cumsum(first, out=keys.view(np.int64))
    return examples, which


def representative_indices(hashes: np.ndarray) -> np.ndarray:
    """For each hash, the position of one that stands for all equal ones. Nothing is sorted."""
    bits = len(hashes).bit_length() + 1
    claims = np.empty(2**bits, np.min_scalar_type(len(hashes)))

    def slots(some: np.ndarray) -> np.ndarray:
        return (spread(some) >> 64 - bits).view(np.int64)

    for block in blocks(len(hashes)):
        claims[slots(hashes[block])] = np.arange(
            block.start, block.stop, dtype=claims.dtype
        )
    found = apply_blockwise(np.int64, lambda some: claims.take(slots(some)), hashes)
    # The few whose slot went to a different hash try again, with other slots.
    lost = np.flatnonzero(
        apply_blockwise(bool, lambda at, own: hashes.take(at) != own, found, hashes)
    )
    if len(lost):
        found[lost] = lost.take(representative_indices(mix64(hashes.take(lost))))
    return found


def grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `distinct` and faster, by ascending position instead of by hash."""
    found = representative_indices(hashes)
    numbers = np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    examples = np.flatnonzero(found == numbers)
    numbers[examples] = np.arange(len(examples), dtype=numbers.dtype)
    return examples, apply_blockwise(np.int64, numbers.take, found)


def sum_by_hash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each hash, the sum of the `counts` of all equal ones."""
    found = representative_indices(hashes)
    sums = np.zeros(len(found), counts.dtype)
    np.add.at(sums, found, counts)
    return sums.take(found)


def stable_sort_positions(parts: np.ndarray) -> np.ndarray:
    """Where a stable sort puts each of `parts`, which are small numbers from 0."""
    narrow = parts.astype(np.min_scalar_type(parts.max(initial=0)))
    numbers = np.arange(len(parts), dtype=np.min_scalar_type(len(parts)))
    return scatter(numbers, narrow.argsort(kind="stable")).astype(np.int64)


def scatter(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """`values` moved to their `places`, which are a permutation."""
    moved = np.empty_like(values)
    moved[places] = values
    return moved


def build_hash_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """A function from hashes to their `values`, or to 0. The `keys` are ascending hashes."""
    parts = max(len(keys), 1)
    after = apply_blockwise(np.int64, lambda some: dealt(some, parts) + 1, keys)
    starts = np.bincount(after, minlength=parts).cumsum(dtype=np.min_scalar_type(parts))
    keys, values = np.append(keys, ~np.uint64(0)), np.append(values, 0)

    def values_of(hashes: np.ndarray) -> np.ndarray:
        # Hashes lie evenly, so each is a step or two from the first key of its range.
        places = starts.take(dealt(hashes, parts)).astype(np.int64)
        met = keys.take(places)
        behind = np.flatnonzero(met < hashes)
        while len(behind):
            places[behind] += 1
            met[behind] = keys.take(places[behind])
            behind = behind[met[behind] < hashes[behind]]
        return values.take(places) * (met == hashes)

    return values_of


def dealt(hashes: np.ndarray, count: int) -> np.ndarray:
    """Which of `count` equal ranges each hash lies in."""
    return ((hashes >> 32) * count >> 32).view(np.int64)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks which of `size` positions lie in a window of `width` at one of `starts`."""
    marks = np.zeros(size, bool)
    for step in range(width):
        marks[step:][starts] = True
    return marks


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of two columns of indexes, in order, and how often each occurs."""
    keys, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def build_list_array(owners: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """`values` as one list for each of `rows` rows. Their `owners` must ascend."""
    offsets = np.searchsorted(owners, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
