"""Scatter-gather n-gram lookups that avoid shuffling one row per n-gram.

Documents are hash-partitioned into *chunks* and n-grams into *buckets*, both sized to fit in a
task. A chunk sends each bucket one *message* with its distinct n-grams for that bucket, so even
the most frequent n-gram is shuffled once per chunk. The bucket responds to each entry, and the
responses are cogrouped with their source chunk. Spark does all the partitioning and shuffling.

In a large corpus, messages would hold only an entry or two, and a frequent n-gram would reach its
bucket from millions of chunks. In that case entries are aggregated in two levels. Given `n` chunks
and buckets, a *relay* merges the requests from about `sqrt(n)` chunks to as many buckets and
forwards them. No task then sends or receives more than about `sqrt(n)` messages.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from courtledger.llm.arrays import run_start_mask, lengths_to_offsets

MESSAGE_SCHEMA = "chunk long, bucket long, entries long, columns array<binary>"

# With this many buckets, a chunk of a million n-grams still has over a hundred per bucket.
FAN_OUT = 8192

# Columns of these dtypes mix many small values, such as counts, with a few large values or hashes.
# They compress faster in two parts: uint16 values, with `_UINT16_MAX` as an overflow sentinel, and
# the full-width values that overflowed.
_SPLIT_DTYPES = np.uint64, np.int64, np.int32
_UINT16_MAX = 2**16 - 1
# Small integers compress through entropy coding, so searching for short matches is wasted work.
_LOW_REDUNDANCY_COMPRESSION_PARAMS = {"min_match": 7, "hash_log": 6}


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes messages directly if `buckets` is at most `fan_out`, and through relays otherwise.

    `keys` and `tallies` are the dtypes of the request columns, in that order. Tallies are summed
    across entries with equal keys. `answers` holds the dtypes of the response columns. Direct and
    relayed routing produce the same responses.
    """

    buckets: int
    fan_out: int
    keys: Sequence[DTypeLike]
    tallies: Sequence[DTypeLike] = ()
    answers: Sequence[DTypeLike] = ()

    def send(
        self, chunk_id: int, bucket_ids: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack a chunk's entries for their first hop. `bucket_ids` must be sorted ascending."""
        if self._span == 1:
            return pack_messages(chunk_id, bucket_ids, *columns)
        bucket_groups, bucket_offsets = np.divmod(
            bucket_ids.astype(np.int64), self._span
        )
        return pack_messages(
            chunk_id, bucket_groups, bucket_offsets.astype(np.uint16), *columns
        )

    def deliver(self, requests_df: DataFrame) -> DataFrame:
        """Return the messages that the buckets receive, merged at the relays if there are any."""
        if self._span == 1:
            return requests_df
        return self._at_relays(requests_df).applyInArrow(
            lambda requests: self._passed_on(requests), MESSAGE_SCHEMA
        )

    def bring_back(self, requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Map the buckets' responses back to the original messages in `requests_df`."""
        if self._span == 1:
            return responses_df
        cogrouped = self._at_relays(requests_df).cogroup(responses_df.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda requests, responses: self._handed_back(requests, responses),
            MESSAGE_SCHEMA,
        )

    @property
    def _span(self) -> int:
        """Number of chunks, and of buckets, served by one relay."""
        return math.isqrt(self.buckets - 1) + 1 if self.buckets > self.fan_out else 1

    def _at_relays(self, requests_df: DataFrame) -> GroupedData:
        relay_id = col("chunk") - col("chunk") % self._span + col("bucket")
        return requests_df.withColumn("relay", relay_id).groupBy("relay")

    def _merged(self, requests: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Aggregate entries by key. Return the sorted columns and each input's index in them."""
        columns = unpack_messages(requests, np.uint16, *self.keys, *self.tallies)
        keys = columns[: len(self.keys) + 1]
        tallies = columns[len(self.keys) + 1 :]
        order = np.lexsort(keys[::-1])
        is_run_start = run_start_mask(*(key[order] for key in keys))
        run_starts = np.flatnonzero(is_run_start)
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_run_start) - 1
        sums = [
            np.add.reduceat(tally[order], run_starts, dtype=tally.dtype)
            for tally in tallies
        ]
        return [key[order[run_starts]] for key in keys] + sums, inverse

    def _passed_on(self, requests: pa.Table) -> pa.Table:
        (bucket_offsets, *columns), _ = self._merged(requests)
        relay_id, bucket_group = (
            requests[name][0].as_py() for name in ("relay", "bucket")
        )
        return pack_messages(
            relay_id,
            bucket_group * self._span + bucket_offsets.astype(np.int64),
            *columns,
        )

    def _handed_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, inverse = self._merged(requests)
        response_columns = unpack_messages(responses.sort_by("bucket"), *self.answers)
        return pack_responses(
            requests, *(column[inverse] for column in response_columns)
        )


def scatter_gather(
    chunks_df: DataFrame,
    route: ShuffleRoute,
    build_requests: Callable[[pa.Table], pa.Table],
    respond: Callable[[DataFrame], DataFrame],
    finalize: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Send each chunk's requests via `route`, then apply `finalize` to its rows and responses.

    Responses are sorted by bucket, which matches the order of the requests.
    """
    requests_df = chunks_df.groupBy("chunk").applyInArrow(
        lambda rows: build_requests(rows), MESSAGE_SCHEMA
    )
    responses_df = route.bring_back(requests_df, respond(route.deliver(requests_df)))
    cogrouped = chunks_df.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda rows, responses: finalize(rows, responses.sort_by("bucket")), schema
    )


def pack_messages(
    chunk_id: int, bucket_ids: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Pack a chunk's entries into one message per bucket. `bucket_ids` must be sorted ascending."""
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    entry_counts = np.diff(starts, append=len(bucket_ids))
    return _build_message_table(
        np.full(len(starts), chunk_id),
        bucket_ids[starts].astype(np.int64),
        entry_counts,
        columns,
    )


def pack_responses(requests: pa.Table, *columns: np.ndarray) -> pa.Table:
    """Pack one response per request. Each column holds one value per request entry."""
    return _build_message_table(
        requests["chunk"], requests["bucket"], requests["entries"].to_numpy(), columns
    )


def unpack_messages(messages: pa.Table, *dtypes: DTypeLike) -> list[np.ndarray]:
    """Decode the columns of `messages`, concatenated in message order."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = messages["columns"].to_pylist()
    part_indices = count()

    def read_part(dtype: DTypeLike) -> np.ndarray:
        index = next(part_indices)
        return np.frombuffer(
            b"".join(decompress(row[index]) for row in rows if row[index]), dtype
        )

    def read_column(dtype: DTypeLike) -> np.ndarray:
        if np.dtype(dtype) not in _SPLIT_DTYPES:
            return read_part(dtype)
        narrow = read_part(np.uint16)
        column = narrow.astype(dtype)
        column[np.flatnonzero(narrow == _UINT16_MAX)] = read_part(dtype)
        return column

    return list(map(read_column, dtypes))


def iter_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one message at a time to bound how much a task unpacks at once."""
    for batch in batches:
        yield from (batch.slice(row, 1) for row in range(len(batch)))


def _build_message_table(
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    entry_counts: np.ndarray,
    columns: tuple[np.ndarray, ...],
) -> pa.Table:
    compress_default = zstandard.ZstdCompressor(level=1).compress
    fast_params = zstandard.ZstdCompressionParameters.from_level(
        1, **_LOW_REDUNDANCY_COMPRESSION_PARAMS
    )
    compress_fast = zstandard.ZstdCompressor(compression_params=fast_params).compress
    offsets, parts = lengths_to_offsets(entry_counts), []
    for column in columns:
        if column.dtype in _SPLIT_DTYPES:
            overflow = np.flatnonzero(column.view(f"u{column.itemsize}") >= _UINT16_MAX)
            narrow = column.astype(np.uint16)
            narrow[overflow] = _UINT16_MAX
            parts += [
                (narrow, offsets, compress_fast),
                (column[overflow], overflow.searchsorted(offsets), compress_default),
            ]
        else:
            parts.append((np.ascontiguousarray(column), offsets, compress_default))
    compressed_parts = [
        [
            compress(part[start:end]) if start < end else b""
            for start, end in pairwise(bounds.tolist())
        ]
        for part, bounds, compress in parts
    ]
    payloads = pa.array(list(zip(*compressed_parts)), pa.list_(pa.binary()))
    return pa.table(
        {
            "chunk": chunk_ids,
            "bucket": bucket_ids,
            "entries": entry_counts,
            "columns": payloads,
        }
    )
