"""Vectorized word splitting that represents words as offsets and hashes, not Python strings."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtledger.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

Texts = pa.Array | pa.ChunkedArray


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes. Both include all non-ASCII bytes, so characters are never split.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte
    `text_starts[t]` of `data` and contains the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: bytes
    alphabet: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(self.counts())

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words, as an Arrow binary array."""
        if indices is None:
            delimiters = bytes(
                value for value in range(256) if not self.alphabet[value]
            )
            lengths = self.ends - self.starts
            word_bytes = self.data.translate(None, delimiters)
        else:
            lengths = self.ends[indices] - self.starts[indices]
            word_bytes = np.frombuffer(self.data, np.uint8)[
                concat_ranges(self.starts[indices], lengths)
            ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - chunk_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64)),
        )
        return mix64(hashes + lengths.view(np.uint64))


def split_words(
    texts: Texts, alphabet: bytes = NON_SPACE, fold_case: bool = True
) -> Words:
    """Split each text into maximal runs of `alphabet` bytes, lowercasing A-Z if `fold_case`."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = b"\n".join([*binary_texts.to_numpy(zero_copy_only=False), b""])
    text_starts = lengths_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)

    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        data.lower() if fold_case else data,
        alphabet,
        starts,
        ends,
        text_starts,
        offsets,
    )


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch` whose total size, excluding the last row, is below `target_size`."""
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // target_size)
    ).tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text` to bound per-task memory."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        )
