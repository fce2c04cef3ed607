"""Arrow batches a few rows at a time.

A batch can hold thousands of long texts or vectors, and Python objects take
several times the memory of the Arrow data they are made from. So only a slice
of a batch is turned into Python objects at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, at most `rows` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mapped_slices(fn: Callable, values: pa.Array, out: pa.DataType, rows: int = SLICE_ROWS) -> Iterator[pa.Array]:
    """`fn` of every value of an array, at most `rows` at a time; null stays null."""
    for start in range(0, max(len(values), 1), rows):
        part = values.slice(start, rows).to_numpy(zero_copy_only=False)
        yield pa.array([None if v is None else fn(v) for v in part], out)


def map_values(fn: Callable, values: pa.Array, out: pa.DataType, rows: int = SLICE_ROWS) -> pa.Array:
    """`fn` of every value of an array; null stays null."""
    return pa.concat_arrays(list(mapped_slices(fn, values, out, rows)))
