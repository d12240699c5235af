"""Small helpers for functions that receive Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def byte_views(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without NULLs as one array, and the
    offsets of its values (one more than there are values), without a copy."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``values``, cut at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
    )


def slices(batch: pa.RecordBatch, column: str, limit: int) -> list[pa.RecordBatch]:
    """The batch cut into runs of rows whose ``column`` holds about ``limit``
    bytes at most; a longer single value is a run of its own."""
    _, offsets = byte_views(batch.column(column))
    cuts, start = [], 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        cuts.append(batch.slice(start, end - start))
        start = end
    return cuts


def read_range(path: str, start: int, count: int) -> bytes:
    """Some bytes of a file in any storage that Arrow reads."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:/", "file:///", 1)
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        return file.read_at(count, start)


def byte_table(some: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of ``some``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(some, np.uint8)] = True
    return table


def words_of(values: np.ndarray, offsets: np.ndarray, white: np.ndarray, cuts: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that lie end to end in ``values``, cut at ``offsets``:
    runs of bytes that are not in the table ``white``, cut also at the places
    ``cuts``. Second, where each word begins in ``values``."""
    inside = ~white[values]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if cuts is not None:
        begins |= cuts
    edges = offsets[:-1][offsets[:-1] < len(values)]
    begins[edges] = inside[edges]
    begins = np.flatnonzero(begins)
    # Without white space, a word ends where the next one begins.
    before = np.cumsum(inside)
    sizes = np.diff(before[begins], append=before[-1] + 1 if len(before) else 1)
    return binary_array(values[inside], np.concatenate(([0], np.cumsum(sizes)))), begins
