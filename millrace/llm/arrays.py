"""Helpers for processing Arrow batches on executors, in chunks that bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_CHUNK_ELEMENTS = 1 << 21


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that each sum to at most ``limit``. Oversized elements get their own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array), dtype=np.float64).reshape(
        len(list_array), width
    )


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def iter_chunks(
    batches: Iterator[pa.Array], chunk_size: int = _CHUNK_ELEMENTS
) -> Iterator[pa.Array]:
    """Split string or list batches at row boundaries into chunks of about ``chunk_size`` bytes or elements."""
    for batch in batches:
        length_func = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        for row_slice in bounded_slices(
            length_func(batch).fill_null(0).to_numpy(), chunk_size
        ):
            yield batch[row_slice]


def map_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_size: int = _CHUNK_ELEMENTS,
) -> Column:
    """Apply ``func`` to each chunk of a column (see :func:`iter_chunks`). It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_chunks(batches, chunk_size))

    return F.arrow_udf(apply, return_type)(column)
