"""NumPy views of the texts in an Arrow batch: bytes, words and hashes of spans.

Texts stay in Arrow's own buffers. Everything here works on a run of rows at a time, so that the
temporary arrays are bounded whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that one run of rows holds at most; a longer text forms a run of its own.
RUN_BYTES = 1 << 20
#: Rows that one run holds at most, for arrays that have a row for each text.
RUN_ROWS = 2048

#: Word separators: space and the control characters from tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of a run of texts: byte bounds, and where each text's words begin (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def free_name(rows: DataFrame, name: str) -> str:
    """name, or name with as many underscores after it as make it unlike any column of rows."""
    taken = {c.lower() for c in rows.columns}
    while any(c.startswith(name) for c in taken):
        name += "_"
    return name


def schema_with(rows: DataFrame, *added: str) -> str:
    """The columns of rows and those added, as one schema."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), *added])


def runs(batch: pa.RecordBatch, column: str, run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most RUN_ROWS rows whose texts hold at most run_bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(total, total[start] + run_bytes, "right")) - 1
        end = max(start + 1, min(end, start + RUN_ROWS))
        yield batch.slice(start, end - start)
        start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes on end and each text's offset, with one more at the end. Null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> Words:
    """Maximal runs of bytes other than separators, never across two texts."""
    inside = ~separators[data]
    before = np.concatenate(([False], inside[:-1]))[: len(data)]
    after = np.concatenate((inside[1:], [False]))[: len(data)]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = False
    after[offsets[filled + 1] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each span; equal spans have equal hashes anywhere."""
    powers, inverses = _powers_up_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, count numbers each, on end."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of values between two bounds.

    Spark moves a binary value as a whole, but an array number by number, which takes longer than making it.
    """
    ends = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values on end, and where each value's begin, with one more at the end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    width = np.dtype(kind).itemsize
    numbers = np.frombuffer(data, kind, (offsets[-1] - offsets[0]) // width, offsets[0]) if offsets[-1] > offsets[0] else np.zeros(0, kind)
    return numbers, (offsets - offsets[0]) // width


def numbers(value: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The numbers of one binary value."""
    return np.frombuffer(value.as_buffer(), kind)


def _powers_up_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < count:
        size = max(count, RUN_BYTES + 1)
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers
