"""Running NumPy functions over text columns in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handed to one call; working arrays are a few times this size.
SLICE_BYTES = 4 << 20


#: What each byte of a text becomes when it is cut into words: A to Z in lower case,
#: digits and bytes of non-ASCII characters as they are, all others a space.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array as one byte array and int64 offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def strings_of(data: np.ndarray, offsets: np.ndarray, kind=None) -> pa.Array:
    """The inverse of ``utf8_bytes`` (binary by default)."""
    return pa.Array.from_buffers(kind or pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch whose texts hold about ``limit`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes + 8, dtype=np.int64) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(docs: DataFrame, text: str, fields: str | T.StructType,
                make: Callable[[], Callable[[pa.Array], list]],
                keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with columns computed from its text column, rows and order kept.

    ``make`` is called once in each task and returns a function from a string
    array to one array for each of ``fields``.  ``keep`` names the columns to
    carry along (all by default); a new column replaces one of its name.
    """
    new = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    names = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    rows = docs.select(*(docs[c] for c in names), docs[text].alias("_text"))
    schema = T.StructType([f for f in rows.schema.fields if f.name != "_text"] + new.fields)
    made = list(to_arrow_schema(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, "_text", limit):
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part["_text"])]
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in names] + [c.cast(f.type) for c, f in zip(columns, made)],
                    [*names, *new.names])

    return rows.mapInArrow(run, schema)


class Hasher:
    """64-bit hashes of any byte ranges of an array in constant time each.

    A polynomial over random byte values with an odd base: prefix sums give
    every range's value, and multiplying by the inverse base's power makes it
    independent of its place.  Equal bytes have equal hashes in every task.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)
    VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hasher._up) <= len(data):
            n = max(len(data) + 1, 1 << 16)
            Hasher._up = np.full(n, self.BASE, np.uint64)
            Hasher._down = np.full(n, self.INVERSE, np.uint64)
            for powers in (Hasher._up, Hasher._down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.VALUES[data] * Hasher._up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * Hasher._down[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))
