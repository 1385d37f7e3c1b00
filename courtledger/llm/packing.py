"""Pack examples into training sequences using vector bin packing.

Each example consumes capacity in three dimensions: tokens, segments and loss tokens. Sequences are
filled one at a time by greedily choosing, among the examples that still fit, the one whose demand
has the largest dot product with the remaining capacity, both normalised by the limits.
See Panigrahy et al., "Heuristics for vector bin packing".

Each task tokenizes and packs its own partition in bounded pools, so tokens are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import count, islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from courtledger.llm.frames import text_or_empty
from courtledger.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from courtledger.llm.words import slice_batch

_POOL_PIECES = 2048
_SLICE_BYTES = 2**20
_MIN_TASK_BYTES = 2 * 2**20
_SEQUENCES_PER_TASK = 2**33
_TURNS_PER_SECTION = 256

_NUMERIC_COLUMNS = (
    "section",
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: float = 0.02,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece. All tokens contribute to the loss.

    A document is encoded as its token ids followed by the EOS id; null or empty text yields only
    EOS. It is split only if it exceeds a limit on its own, or to fill a sequence whose unused
    fraction would otherwise exceed `max_gap`. The output columns are `doc_id`, `start` (within the
    document), `length`, `loss_tokens`, `example_tokens` (full document length), `sequence_id`,
    `offset` (within the sequence), `token_ids` (little-endian 32-bit) and `loss_mask` (one byte per
    token).

    Duplicate rows and rows with a null id are packed normally. Ties between pieces go to the
    smaller id. Sequence ids are unique but not consecutive, and which pieces share a sequence
    depends on how `docs` is partitioned.
    """
    parts = array(
        struct(_valid_utf8_text().alias("text"), lit(True).alias("bears_loss"))
    )
    examples = docs.select("doc_id", lit(0).alias("section"), parts.alias("parts"))
    # Coalesce small partitions, since every task leaves one sequence partially filled.
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 1
    examples = examples.coalesce(math.ceil(total_bytes / _MIN_TASK_BYTES))
    return _pack_examples(examples, vocabulary, limits, max_gap).drop("section")


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Pack instruction data with `conv_id`, `turn`, `role` and `text` columns, like `pack_documents`.

    An example is a conversation's ordered turns, each terminated by the EOS id, and is never split
    to fill a gap. Only turns from `loss_roles` contribute to the loss; null roles are masked. Turns
    with the same number are ordered by text, and duplicate rows are dropped. Each range of 256 turn
    numbers is a `section` packed as a separate example, which spreads very long conversations
    across tasks. A turn with a null `turn` or `conv_id` is its own example, with a negative section.
    """
    unique_turns = turns.select(
        "conv_id", "turn", "role", _valid_utf8_text().alias("text")
    ).distinct()
    turn_bucket = when(
        col("conv_id").isNotNull(), floor(col("turn") / _TURNS_PER_SECTION)
    )
    section = coalesce(
        turn_bucket, xxhash64("turn", "role", "text").bitwiseOR(-(2**63))
    )
    is_loss_role = coalesce(col("role").isin(*loss_roles), lit(False)).alias(
        "bears_loss"
    )
    parts = sort_array(collect_list(struct("turn", "text", is_loss_role)))
    examples = unique_turns.groupBy("conv_id", section.alias("section")).agg(
        parts.alias("parts")
    )
    return _pack_examples(examples, vocabulary, limits, max_gap=1)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's `token_ids` and `loss_mask`, padded to `sequence_length`, and `segment_lengths`."""
    piece_list = collect_list(struct("offset", "length", "token_ids", "loss_mask"))
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(piece_list).alias("pieces")
    )

    def concat_and_pad(name: str, pad: bytes) -> Column:
        concatenated = aggregate(
            col("pieces")[name], lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(concatenated, sequence_length * len(pad), lit(pad)).alias(name)

    return sequences.select(
        "sequence_id",
        concat_and_pad("token_ids", np.array(pad_id, TOKEN_DTYPE).tobytes()),
        concat_and_pad("loss_mask", b"\0"),
        col("pieces.length").alias("segment_lengths"),
    )


def fill_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign item indices to bins with the dot-product heuristic. Item `i` requires `demands[:, i]`."""
    scaled_demands = demands / capacity[:, None].astype(float) ** 2
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        free_capacity = capacity
        candidates = np.flatnonzero(unassigned)
        items = []
        while len(candidates):
            best = candidates[
                np.argmax(free_capacity @ scaled_demands.take(candidates, axis=1))
            ]
            items.append(int(best))
            unassigned[best] = False
            free_capacity = free_capacity - demands[:, best]
            fits = (demands.take(candidates, axis=1) <= free_capacity[:, None]).all(
                axis=0
            )
            candidates = candidates[fits & unassigned[candidates]]
        bins.append(items)
    return bins


class _Piece(NamedTuple):
    example: object
    section: int
    start: int
    length: int
    loss_tokens: int
    example_tokens: int
    token_ids: bytes
    loss_mask: bytes

    def part(self, start: int, end: int) -> Self:
        return self._replace(
            start=self.start + start,
            length=end - start,
            loss_tokens=self.loss_mask.count(1, start, end),
            token_ids=self.token_ids[
                start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize
            ],
            loss_mask=self.loss_mask[start:end],
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _pack_examples(
    examples: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits, max_gap: float
) -> DataFrame:
    """Pack (id, `section`, `parts`) rows, sorting each partition so task retries are deterministic."""
    id_column, id_type = examples.dtypes[0]
    size_bytes = aggregate(
        "parts", lit(0), lambda acc, part: acc + octet_length(part["text"])
    )
    sorted_examples = examples.toDF("example", "section", "parts").sortWithinPartitions(
        "example", "section", xxhash64("parts")
    )
    numeric_ddl = ", ".join(f"{column} long" for column in _NUMERIC_COLUMNS)
    pieces = sorted_examples.withColumn("size", size_bytes).mapInArrow(
        partial(_pack_batches, vocabulary, limits, max_gap),
        f"example {id_type}, {numeric_ddl}, token_ids binary, loss_mask binary",
    )
    return pieces.withColumnRenamed("example", id_column)


def _pack_batches(
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    max_gap: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode, key_types = vocabulary.encoder(), {}

    def iter_pieces() -> Iterator[_Piece]:
        for batch in batches:
            key_types["example"] = batch["example"].type
            for rows in slice_batch(batch, batch["size"].to_numpy(), _SLICE_BYTES):
                parts = rows["parts"].flatten()
                token_ids, offsets = encode(parts.field("text"))
                loss_mask = np.repeat(
                    parts.field("bears_loss").to_pylist(), np.diff(offsets)
                )
                part_offsets = rows["parts"].offsets.to_numpy()
                spans = pairwise(offsets[part_offsets - part_offsets[0]].tolist())
                keys = zip(rows["example"].to_pylist(), rows["section"].to_pylist())
                for key, (start, end) in zip(keys, spans):
                    yield from _split_example(
                        key, token_ids[start:end], loss_mask[start:end], limits
                    )
                pa.default_memory_pool().release_unused()

    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
    for sequences in _pack_sequences(iter_pieces(), limits, max_gap):
        output_rows = []
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for piece in sequence:
                output_rows.append(
                    {**piece._asdict(), "sequence_id": sequence_id, "offset": offset}
                )
                offset += piece.length
        binary_types = {"token_ids": pa.binary(), "loss_mask": pa.binary()}
        schema = pa.schema(
            {**key_types, **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), **binary_types}
        )
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _split_example(
    key: tuple, token_ids: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    example = _Piece(
        *key,
        0,
        len(token_ids),
        0,
        len(token_ids),
        token_ids.tobytes(),
        loss_mask.tobytes(),
    )
    start = 0
    while start < len(token_ids):
        end = min(start + limits.tokens, len(token_ids))
        loss_positions = np.flatnonzero(loss_mask[start:end])
        if len(loss_positions) > limits.loss_tokens:
            end = start + int(loss_positions[limits.loss_tokens])
        yield example.part(start, end)
        start = end


def _pack_sequences(
    pieces: Iterator[_Piece], limits: SequenceLimits, max_gap: float
) -> Iterator[list[list[_Piece]]]:
    """Yield packed sequences pool by pool, carrying each pool's least full one into the next."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    carryover: list[_Piece] = []
    while new_pieces := list(islice(pieces, _POOL_PIECES)):
        pool = carryover + new_pieces
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool]
        ).T.copy()
        sequences = [
            [pool[item] for item in items] for items in fill_bins(demands, capacity)
        ]
        sequences.sort(key=_sequence_length, reverse=True)
        _fill_gaps(sequences, limits, max_gap)
        *completed, carryover = sequences
        if completed:
            yield completed
    if carryover:
        yield [carryover]


def _sequence_length(sequence: list[_Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _fill_gaps(
    sequences: list[list[_Piece]], limits: SequenceLimits, max_gap: float
) -> None:
    """Move tokens from the last sequences into earlier ones whose unused fraction exceeds `max_gap`."""
    max_tokens = min(limits.tokens, limits.loss_tokens)
    i = 0
    while i < len(sequences) - 1:
        gap = max_tokens - _sequence_length(sequences[i])
        if gap <= max_gap * max_tokens or len(sequences[i]) == limits.segments:
            i += 1
            continue
        piece = sequences[-1].pop()
        sequences[i].append(piece.part(0, min(gap, piece.length)))
        if gap < piece.length:
            sequences[-1].append(piece.part(gap, piece.length))
        elif not sequences[-1]:
            sequences.pop()
