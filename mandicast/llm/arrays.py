"""Whole texts as byte arrays: the numpy helpers behind the text operators.

An Arrow batch holds its texts back to back in one buffer, so a few array
operations over that buffer handle thousands of texts at once. Every function
here takes ``data`` (the bytes) with ``offsets`` (where each text starts, and
the end of the last), and none lets a word or window run across two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are worked on in pieces of about this many bytes, which bounds memory
# and keeps the arrays in the processor's cache. One longer text is one piece.
CHUNK_BYTES = 1 << 18

# The white space that ends a word: space, tab, line feed, vertical tab, form
# feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Odd multipliers of the rolling hashes. Two hashes with different bases are
# independent, for keys that must stay apart among many billions.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_INVERSE = {base: pow(base, -1, 1 << 64) for base in (BASE, SECOND_BASE)}
_BYTE_VALUES = np.random.default_rng(20210401).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def prefix_hashes(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Rolling-hash state before each value and after the last."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    state = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=state[1:])
    return state


def span_hashes(
    state: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE
) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal spans hash equally."""
    inverse = _power(_INVERSE[base], len(state))
    lengths = (ends - starts).astype(np.uint64)
    return mix((state[ends] - state[starts]) * inverse[starts] + lengths)


def window_hashes(state: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every window of ``width`` values, as :func:`span_hashes` has them."""
    n = len(state) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((state[width:] - state[:n]) * _power(_INVERSE[BASE], n) + np.uint64(width))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of true values within a text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def counts_within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text column; null texts have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, pa.scalar("", column.type))
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, width)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return values, offsets.astype(np.int64) - int(offsets[0])


def to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A batch in slices of about :data:`CHUNK_BYTES` of text, with their bytes."""
    data, offsets = text_buffers(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        end = max(end, start + 1)
        own = offsets[start : end + 1]
        yield batch.slice(start, end - start), data[own[0] : own[-1]], own - own[0]
        start = end


Compute = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], Mapping[str, object]]


def with_text_columns(
    df: DataFrame, fields: Mapping[str, str], compute: Compute, text: str = "text"
) -> DataFrame:
    """``df`` with columns worked out from whole texts, some thousands at a time.

    ``fields`` names the new columns and their Spark types; ``compute`` gets
    the bytes, the offsets and the rows and returns the columns by name. A
    column of ``df`` that bears a new column's name is replaced.
    """
    taken = {name.lower() for name in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken or f.name == text]
    names = [f.name for f in kept]
    added = T._parse_datatype_string(", ".join(f"{k} {v}" for k, v in fields.items()))
    if text in fields:
        kept = [f for f in kept if f.name != text]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, text):
                new = compute(data, offsets, rows)
                columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
                columns += [x if isinstance(x, pa.Array) else pa.array(x) for x in map(new.get, fields)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + list(fields))

    return df.select(*[f"`{n}`" for n in names]).mapInArrow(over, T.StructType(kept + added.fields))
