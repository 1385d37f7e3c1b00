"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, zeroifnull

from courtledger.llm import arrays, exchange

_FINGERPRINTS_PER_WORD = 3
# 16 MiB. Overfilling the filter raises the false positive rate but never causes false negatives.
_MAX_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of fingerprints (the low 32 bits of hashes). Each sets two bits in one word."""

    words: np.ndarray

    @classmethod
    def of(cls, messages: DataFrame) -> Self:
        """Build a filter from the fingerprints in the first column of materialized `messages`."""
        num_fingerprints = messages.agg(zeroifnull(F.sum("entries"))).first()[0]
        num_words = min(num_fingerprints // _FINGERPRINTS_PER_WORD + 1, _MAX_WORDS)

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in exchange.iter_messages(batches):
                indices, masks = _word_indices_and_masks(
                    *exchange.unpack_messages(message, np.uint32), num_words
                )
                yield pa.record_batch(
                    {"at": indices.astype(np.int32), "bits": masks.view(np.int32)}
                )

        by_word = messages.mapInArrow(compute_bit_masks, "at int, bits int").groupBy(
            "at"
        )
        indices, masks = by_word.agg(bit_or("bits")).toArrow().columns
        words = np.zeros(num_words, np.uint32)
        words[indices.to_numpy()] = masks.to_numpy().view(np.uint32)
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash's fingerprint for membership. False positives are possible."""
        return arrays.apply_blockwise(bool, self._holds, hashes)

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        indices, masks = _word_indices_and_masks(
            hashes.astype(np.uint32), len(self.words)
        )
        return self.words.take(indices) & masks == masks


def _word_indices_and_masks(
    fingerprints: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    one = np.uint32(1)
    return fingerprints.astype(np.int64) * num_words >> 32, one << (
        fingerprints & 31
    ) | one << (fingerprints >> 5 & 31)
