"""Builders for small test corpora. All texts, pages, chat turns and credentials are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT, _NUMBER = pa.string(), pa.int64()
TABLES = {
    "documents": {
        "doc_id": _NUMBER,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _NUMBER,
    },
    "benchmark": {"item_id": _NUMBER, "text": _TEXT},
    "labels": {"doc_id": _NUMBER, "quality": pa.int32()},
    "pages": {"page_id": _NUMBER, "url": _TEXT, "html": _TEXT},
    "conversations": {
        "conv_id": _NUMBER,
        "turn": pa.int32(),
        "role": _TEXT,
        "text": _TEXT,
    },
}
# Names that collide with the operators' own columns.
CLASHING_COLUMNS = (
    "text_hash chunk bucket group host node key size start end kind spans found document kept "
    "score shard slot stratum license owner parts n_words component_id place"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate lines of random words. Texts with different seeds share no word sequences."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]) for start in range(0, num_words, 15)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted trailing columns are null."""
    return spark.createDataFrame(_table("documents", rows))


def write_corpus(
    folder: Path, clashing: bool = False, **tables: Iterable[tuple]
) -> str:
    """Write a corpus to `folder` and return its path. Omitted tables are empty."""
    for name in TABLES:
        table = _table(name, tables.get(name, []))
        for column in CLASHING_COLUMNS if clashing else ():
            table = table.append_column(column, pa.array(["mine"] * len(table), _TEXT))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = TABLES[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


BENCHMARK_ITEM = generate_text("item", 30)
FAKE_SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "one", None, None),
    (5, "One  TWO", "en", "a"),
    (6, "one\ttwo\n", "en", "b"),
    (7, "ÉCOLE école İ ß 李 王 \U0001f3c0 é nul\0l it's <|endoftext|> 42", "fr", "a"),
    (8, f"\U0001f3c0é token='{FAKE_SECRET}' {generate_text(8)}", "en", None),
    (9, generate_text("long", 200_000), "en", "a"),
    (10, "x" * 100_000, "en", "a"),
    (11, "again " * 5000, "en", "a"),
    (12, f"{generate_text(12)} {BENCHMARK_ITEM.upper()}", "en", "b"),
    *[(13, generate_text("repeated"), "en", "a")] * 3,
    (14, generate_text("repeated"), "en", "b"),
    (15, generate_text("first of one id"), "en", "a"),
    (15, generate_text("second of one id"), "en", "a"),
    (None, generate_text("no id"), "en", "a"),
    (None, generate_text("repeated"), "en", "a"),
    (None, None),
    (-(2**63), generate_text("least id"), "en", "a"),
]
EDGE_CASE_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (10, BENCHMARK_ITEM),
    (2, None),
    (3, "?!"),
    (None, "one two"),
    (4, "ß"),
]
EDGE_CASE_LABELS = [(8, 1), (8, 0), (9, None), (None, 1), (13, 1), (13, 1), (999, 0)]
EDGE_CASE_PAGES = [
    (1, "https://a.test/", None),
    (2, None, ""),
    (None, "no address", "<p>Kept</p>"),
    *[(3, "https://b.test/x", "<article><p>Said four times over</p></article>")] * 4,
    (4, "https://c.test/", f"<article><p>{generate_text('long', 200_000)}"),
    (5, "https://d.test/", "<div>" * 5000 + "deep <![odd[ x ]]> down <p"),
]
EDGE_CASE_TURNS = [
    (1, 0, "user", "Hello there"),
    *[(1, 1, "assistant", "Good day to you")] * 2,
    (1, 1, None, None),
    (1, None, "assistant", "unnumbered"),
    (None, 0, "assistant", ""),
    (2, 0, "assistant", generate_text("long", 20_000)),
]
