"""Turning texts into token ids inside a task, with a ready-made `tokenizers` vocabulary."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courtledger.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from courtledger.llm.words import Words, split_words

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256
_PROBE_TEXTS = pa.array(["The  first,\nand ÉCOLE's 2nd one"])

# The marks that no token joins to a letter. Those that special tokens are spelt with are left out.
_LETTER, _PUNCTUATION = 1, 2
_BYTE_KINDS = bytes(
    _LETTER * bytes([value]).isalpha() + _PUNCTUATION * (value in b'!"#$%&)*,.:;?')
    for value in range(256)
)

# Gives the ids of all texts in a row, and where each text's ids start and the last one's end.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, and the `end_id` that closes every text.

    `by_word` is for a tokenizer that lower-cases, drops white space and joins nothing across it. A
    task then encodes each distinct word once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Self:
        """Read the file `name` in `folder`, by default the one that `TOKENIZER_DIR` names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)

    def encoder(self) -> Encoder:
        """A function that encodes texts without nulls, for use within one task."""
        tokenizer = _load_tokenizer(self.definition)
        cache: dict[bytes, bytes] = {}
        if self.by_word:
            both = _encode_by_word(tokenizer, cache, _PROBE_TEXTS), _encode_whole(
                tokenizer, _PROBE_TEXTS
            )
            if not all(map(np.array_equal, *both)):
                raise ValueError("This tokenizer cannot be applied word by word.")

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if self.by_word:
                ids, offsets = _encode_by_word(tokenizer, cache, texts)
            else:
                ids, offsets = _encode_whole(tokenizer, texts)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """One for all tasks of a worker, which would otherwise grow with each one that it builds."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), lengths_to_offsets([len(text) for text in ids])


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    pieces, text_offsets = _pre_tokenize(split_words(texts, fold_case=False))
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()

    unknown = list(filterfalse(cache.__contains__, distinct))
    for encode, chosen in (
        (_encode_ascii_words, filter),
        (_encode_other_words, filterfalse),
    ):
        some = list(chosen(bytes.isalpha, unknown))
        ids, offsets = encode(tokenizer, list(map(bytes.decode, some)))
        data, cuts = (
            np.array(ids, TOKEN_DTYPE).tobytes(),
            (TOKEN_DTYPE.itemsize * offsets).tolist(),
        )
        cache.update(zip(some, (data[start:end] for start, end in pairwise(cuts))))

    encoded = pa.array(list(map(cache.get, distinct)), pa.large_binary()).take(
        coded.indices
    )
    word_offsets = (
        lengths_to_offsets(pc.binary_length(encoded).to_numpy()) // TOKEN_DTYPE.itemsize
    )
    return (
        np.frombuffer(encoded.buffers()[2], TOKEN_DTYPE, word_offsets[-1]),
        word_offsets[text_offsets],
    )


def _pre_tokenize(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The words cut before punctuation that follows a letter, and each text's first piece.

    Pieces in ASCII are lower-cased. Both steps leave far fewer distinct ones to encode.
    """
    _, starts, data = words.spelled().buffers()
    starts = np.frombuffer(starts, np.int64)
    data = data.to_pybytes()
    kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    is_cut[starts] = True
    cuts = np.flatnonzero(is_cut)

    folded = np.frombuffer(bytearray(data).lower(), np.uint8)
    foreign = np.searchsorted(cuts, np.flatnonzero(folded >= 0xC0), "right") - 1
    foreign = foreign[run_start_mask(foreign)]
    kept = concat_ranges(cuts[foreign], cuts[foreign + 1] - cuts[foreign])
    folded[kept] = np.frombuffer(data, np.uint8)[kept]
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(folded)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    return pieces, np.searchsorted(cuts, starts[words.offsets])


def _encode_ascii_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    """A word of ASCII letters needs no normalising or splitting, the slowest steps by far."""
    tokens = list(map(tokenizer.model.tokenize, words))
    return [token.id for word in tokens for token in word], lengths_to_offsets(
        list(map(len, tokens))
    )


def _encode_other_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    ids, lengths = [], []
    for first in range(0, len(words), _WORDS_PER_CALL):
        some = words[first : first + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(some), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_starts = lengths_to_offsets([len(word) + 1 for word in some])
        ids += encoding.ids
        lengths += np.diff(np.searchsorted(token_starts, word_starts)).tolist()
    return ids, lengths_to_offsets(lengths)
