"""Tests for Python memory usage while landing records. The records are synthetic test data."""

import json
import tracemalloc
from collections import deque
from collections.abc import Iterator

import pyarrow as pa

from courtledger.sinks.team_landing import _write_files
from courtledger.sources.folder import _read_files
from courtledger.sources.json_text import _read_data_array, _parse_batches

RECORD = json.dumps({"note": "x" * 1000})


def measure_peak_bytes(iterator: Iterator) -> int:
    tracemalloc.start()
    try:
        deque(iterator, maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_writes_large_file_with_bounded_memory(tmp_path):
    row = {
        "kind": "stats",
        "team_id": 1,
        "part": 0,
        "parts": 1,
        "record": RECORD.encode(),
    }
    batches = [pa.RecordBatch.from_pylist([row] * 200)] * 100
    assert measure_peak_bytes(_write_files(f"file:{tmp_path}", batches)) < 4 * 2**20
    written_json = (tmp_path / "stats" / "1_stats.json").read_text()
    assert json.loads(written_json) == [json.loads(RECORD)] * 20_000


def test_parses_large_page_batch_in_chunks():
    pages = pa.array([f'{{"data": [{RECORD}]}}', None] * 20_000)
    result_type = pa.list_(pa.string())
    assert (
        measure_peak_bytes(_parse_batches(_read_data_array, result_type, [pages]))
        < 4 * 2**20
    )
    chunks = pa.chunked_array(_parse_batches(_read_data_array, result_type, [pages]))
    assert chunks.to_pylist() == [[RECORD], None] * 20_000


def test_reads_large_empty_and_missing_files_in_one_batch(tmp_path):
    bodies = {
        "large": RECORD.encode() * 300,
        "gone": None,
        "empty": b"",
        "small": b"[]",
    }
    for name in ("large", "empty", "small"):
        (tmp_path / name).write_bytes(bodies[name])
    file_listing = pa.record_batch({"file_path": list(bodies), "size": [1] * 4})
    (output_batch,) = _read_files(f"file:{tmp_path}", [file_listing])
    assert output_batch["body"].to_pylist() == list(bodies.values())
