"""Fingerprint texts by context-triggered piecewise hashing, and compare the fingerprints.

A hash of the last few bytes decides where a piece ends, so an edit changes only the pieces it
touches. Each piece gives one letter. A fingerprint holds the letters for two piece sizes, one about
twice the other; texts whose sizes fit are compared by the edit distance between their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.words import bounded_batches, mix, span_hashes, text_bytes

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
TRIGGER_BYTES = 7  # the context that decides whether a piece ends
MAX_LETTERS = 64  # pieces at the smaller size; the size doubles until the whole text fits
_CODES = mix(np.arange(1001, 1257, dtype=np.uint64))


def _levels(data: np.ndarray) -> np.ndarray:
    """For each byte, the largest size (as a power of two) at which a piece ends behind it."""
    rolled = np.zeros(len(data), np.uint64)
    for back in range(min(TRIGGER_BYTES, len(data))):
        rolled[back:] += _CODES[data[: len(data) - back]] << np.uint64(back * 5)
    rolled = mix(rolled)
    lowest = rolled & (~rolled + np.uint64(1))  # the lowest set bit; half of all values have bit 0
    return np.where(lowest == 0, 64, np.log2(np.maximum(lowest, 1).astype(np.float64))).astype(np.int8)


def _signature(data: np.ndarray, ends: np.ndarray) -> str:
    bounds = np.concatenate([[0], ends])
    return LETTERS[span_hashes(data, bounds[:-1], bounds[1:], _CODES) >> np.uint64(58)].tobytes().decode()


def text_fingerprint(data: np.ndarray) -> str:
    """``size:letters:letters`` of one text's bytes; the sizes are powers of two.

    The whole text counts, whatever its length. An empty text gives ``0::``.
    """
    if not len(data):
        return "0::"
    levels = _levels(data)
    levels[-1] = 64  # the last piece ends with the text
    reached = np.cumsum(np.bincount(levels, minlength=66)[::-1])[::-1]  # pieces at each size
    size = int(np.flatnonzero(reached <= MAX_LETTERS)[0])
    return ":".join([str(size), *(_signature(data, np.flatnonzero(levels >= s) + 1) for s in (size, size + 1))])


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column named in ``columns`` (text to new name).

    Equal texts have equal fingerprints. Null texts count as empty.
    """
    names = df.columns
    schema = T.StructType([*df.schema.fields, *(T.StructField(new, T.StringType()) for new in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, names.index(next(iter(columns)))):
            added = []
            for text in columns:
                data, bounds = text_bytes(batch.column(names.index(text)))
                added.append(pa.array([text_fingerprint(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.fieldNames())

    return df.mapInArrow(add, schema)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Letters are compared at the piece sizes that both fingerprints have; if there is none, the
    texts differ too much in length and the likeness is 0. Two empty texts are alike.
    """
    a, b = F.split(one, ":"), F.split(other, ":")
    gap = a[0].cast("int") - b[0].cast("int")

    def compared(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(one == other, 1.0)
        .when((a[1] == "") | (b[1] == ""), 0.0)
        .when(gap == 0, F.greatest(compared(a[1], b[1]), compared(a[2], b[2])))
        .when(gap == 1, compared(a[1], b[2]))
        .when(gap == -1, compared(a[2], b[1]))
        .otherwise(0.0)
    )
