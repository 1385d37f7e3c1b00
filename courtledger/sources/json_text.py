"""Split JSON documents into the raw text of their elements, for jobs that pass records through.

Spark can only re-serialize a parsed value, which rounds long numbers and reorders fields. These
functions preserve each element's original text. Only line breaks between tokens, and the
indentation that follows them, are removed.
"""

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from courtledger.schemas import BIGINT, STRING, struct_of

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*([\[\]{}:,]?)[ \t\r\n]*")
_LINE_BREAK_PATTERN = re.compile(r"\n[ \t\n]*")
_CHARS_PER_BATCH = 2**20


def extract_flattened_elements(body_column: str) -> Column:
    """Return a document's `length` and its `elements` flattened by one level, or null if invalid.

    A non-array document is treated as one element.
    """
    return _apply_parser_udf(
        _read_flattened_elements,
        struct_of(length=BIGINT, elements=ArrayType(STRING)),
        body_column,
    )


def extract_data_elements(body_column: str) -> Column:
    """Return the raw elements of an object's `data` array, or null if there is no such array."""
    return _apply_parser_udf(_read_data_array, ArrayType(STRING), body_column)


class _JsonScanner:
    """A cursor over a JSON string. Consuming invalid JSON raises `ValueError`."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.at = _WHITESPACE_PATTERN.match(text).end()
        self.decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        )

    def sees(self, token: str) -> bool:
        return self.text.startswith(token, self.at)

    def take(self, *delimiters: str) -> str:
        match = _DELIMITER_PATTERN.match(self.text, self.at)
        if match[1] not in delimiters:
            raise ValueError(f"Expected one of {delimiters} at {self.at}")
        self.at = match.end()
        return match[1]

    def value(self) -> str:
        start, (_, self.at) = self.at, self.decoder.raw_decode(self.text, self.at)
        return _LINE_BREAK_PATTERN.sub(
            "", self.text[start : self.at].replace("\r", "\n")
        )

    def members(self, brackets: str, read_member: Callable[[], object]) -> list:
        opening, closing = brackets
        self.take(opening)
        items = [] if self.sees(closing) else [read_member()]
        while self.take(",", closing) == ",":
            items.append(read_member())
        return items


def _read_flattened_elements(cursor: _JsonScanner) -> tuple[int, list[str]]:
    def read_page() -> list[str]:
        return (
            cursor.members("[]", cursor.value) if cursor.sees("[") else [cursor.value()]
        )

    pages = cursor.members("[]", read_page) if cursor.sees("[") else [read_page()]
    return len(pages), [element for elements in pages for element in elements]


def _read_data_array(cursor: _JsonScanner) -> list[str] | None:
    def read_field() -> tuple[str, list[str] | str]:
        name = json.loads(cursor.value() if cursor.sees('"') else "")
        cursor.take(":")
        return name, (
            cursor.members("[]", cursor.value) if cursor.sees("[") else cursor.value()
        )

    data = dict(cursor.members("{}", read_field)).get("data")
    return data if isinstance(data, list) else None


def _parse_batches(
    parser: Callable[[_JsonScanner], object],
    return_type: pa.DataType,
    batches: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    """Apply `parser` to each string, yielding small chunks regardless of the input batch size."""

    def parse_document(text: str | None) -> object:
        cursor = _JsonScanner(text or "")
        try:
            parsed = parser(cursor)
        except (ValueError, RecursionError):
            return None
        return parsed if _WHITESPACE_PATTERN.fullmatch(cursor.text, cursor.at) else None

    for batch in batches:
        chunk, pending_chars = [], 0
        for end, text in enumerate((text.as_py() for text in batch), start=1):
            chunk.append(parse_document(text))
            pending_chars += len(text or "")
            if pending_chars >= _CHARS_PER_BATCH or end == len(batch):
                yield pa.array(chunk, return_type)
                chunk, pending_chars = [], 0


def _apply_parser_udf(
    parser: Callable[[_JsonScanner], object], return_type: DataType, body_column: str
) -> Column:
    def split_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _parse_batches(parser, to_arrow_type(return_type), batches)

    return arrow_udf(split_json, return_type)(try_validate_utf8(body_column))
