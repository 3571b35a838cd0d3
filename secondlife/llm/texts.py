"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from secondlife.llm.tables import in_small_batches


def _word_letters() -> np.ndarray:
    table = np.full(256, ord(" "), np.uint8)
    for first, last in ((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF)):
        table[first:last + 1] = np.arange(first, last + 1)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


#: Bytes of words in lower case; every other byte is a space.
WORD_LETTERS = _word_letters()


def words_as_bytes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``text`` in UTF-8, lower-cased and parted by one space, and where each byte stood in the text."""
    raw = WORD_LETTERS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    letter = raw != 32
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    places = np.flatnonzero(keep)
    return raw[places], places


_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def word_hashes(text: str | None, first_bytes: int | None = None) -> np.ndarray:
    """64-bit hashes of the lower-case words of a whole text, in order; or only of each word's ``first_bytes``."""
    letters, _ = words_as_bytes(text)
    if not len(letters):
        return np.zeros(0, np.uint64)
    space = letters == 32
    starts = np.concatenate([[0], np.flatnonzero(space[:-1]) + 1])
    at = np.arange(len(letters)) - np.repeat(starts, np.diff(np.append(starts, len(letters))))
    if first_bytes:
        space = space | (at >= first_bytes)
    return mixed(np.add.reduceat(np.where(space, 0, letters).astype(np.uint64) * _POWERS[at % len(_POWERS)], starts))


def add_text_columns(docs: DataFrame, fields: list[T.StructField], compute: Callable[[list[str | None]], list],
                     text_column: str = "text") -> DataFrame:
    """``docs`` with columns computed from whole texts, a batch at a time; existing columns of those names are replaced.

    ``compute`` gets a batch of texts and returns the values of each new column.
    """
    docs = in_small_batches(docs).drop(*(f.name for f in fields))
    at = docs.columns.index(text_column)
    kinds = {T.StringType: pa.string(), T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(),
             T.BinaryType: pa.binary()}
    types = [pa.list_(kinds[type(f.dataType.elementType)]) if isinstance(f.dataType, T.ArrayType)
             else kinds[type(f.dataType)] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [pa.array(values, kind) for values, kind in
                     zip(compute(batch.column(at).to_pylist()), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                             names=[*batch.schema.names, *(f.name for f in fields)])

    return docs.mapInArrow(run, T.StructType([*docs.schema, *fields]))
