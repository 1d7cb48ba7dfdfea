"""Vectorized NumPy text processing in chunks of bounded size.

Ragged arrays are represented as a flat values array plus an element count per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

TEXT_BYTES_PER_CHUNK = 2 << 20


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_col: str,
    chunk_bytes: int = TEXT_BYTES_PER_CHUNK,
) -> Column:
    """Apply `func` as an Arrow UDF in chunks of about `chunk_bytes`. Texts are never split, and nulls become ''."""

    @F.arrow_udf(from_arrow_type(return_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)], return_type
        ).combine_chunks()

    # Mark as nondeterministic, or the optimiser copies the UDF into filters on its result and evaluates it twice.
    return process_batch.asNondeterministic()(F.col(text_col).cast("string"))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.Array]:
    texts = texts.fill_null("")
    return (
        texts[row_slice]
        for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row's values, returning 0 for empty rows."""
    sums = np.zeros(
        (len(counts), *values.shape[1:]), np.result_type(values.dtype, np.int64)
    )
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each offset of a byte array, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
