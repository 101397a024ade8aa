"""Splitting whole texts into words on their UTF-8 bytes, and mapping Spark rows through Python in Arrow batches.

``bytes.split`` splits at the six ASCII white-space bytes and leaves every byte of a longer character alone, so
both splitters agree with a regular expression over the code points and run at memory speed.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
_NO_LETTER = bytes(b for b in range(128) if not chr(b).isalnum())
_LETTERS_ONLY = bytes.maketrans(_UPPER + _NO_LETTER, _LOWER + b" " * len(_NO_LETTER))


def utf8(text: str | None) -> bytes:
    """The text's bytes; a missing text is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def letters_only(text: str | None) -> bytes:
    """The text's bytes with A-Z lower-cased and every other ASCII character but letters and digits as a space."""
    return utf8(text).translate(_LETTERS_ONLY)


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return letters_only(text).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs between ASCII white space, with A-Z lower-cased."""
    return utf8(text).translate(_LOWER_CASE).split()


def map_texts(rows: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: pa.Schema) -> DataFrame:
    """Run one Python function over every row, in Arrow batches and without a shuffle.

    ``make()`` is called once per task and returns the function; that gets a row's values in column order and
    yields the output rows for it. Output leaves in batches of at most about 4,096 rows, so memory is bounded by
    one input batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out.extend(one(*row))
                if len(out) >= 4096:
                    yield to_batch(out, schema)
                    out = []
            if out:
                yield to_batch(out, schema)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
