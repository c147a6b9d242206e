"""Moving between Arrow columns and numpy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return (
        combine_chunks(column).to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    )


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A non-empty column of equally long lists, plain or packed, one matrix row per list."""
    if column.type not in (pa.binary(), pa.large_binary()):
        return to_numpy(combine_chunks(column).flatten(), dtype).reshape(
            len(column), -1
        )
    return unpack_floats(column).astype(dtype, copy=False).reshape(len(column), -1)


def unpack_floats(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The 32-bit floats of a packed column, end to end."""
    packed = combine_chunks(column.cast(pa.large_binary()))
    _, offsets, content = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64, packed.offset + len(packed) + 1)
    return np.frombuffer(
        (content or b"")[bounds[packed.offset] : bounds[-1]], np.float32
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """A list column's entries end to end, and bounds: list ``i`` is ``entries[bounds[i]:bounds[i + 1]]``."""
    column = combine_chunks(column)
    bounds = to_numpy(column.offsets, np.int64)
    return column.flatten(), bounds - bounds[0]


def to_list_column(
    entries: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), entries
    )


def to_vector_column(rows: np.ndarray) -> pa.ListArray:
    return to_list_column(rows.ravel(), np.full(len(rows), rows.shape[1]))


def pack_floats(lists: pa.ListArray) -> pa.BinaryArray:
    """Each list of 32-bit floats as its bytes."""
    entries, bounds = flatten_lists(lists)
    values = to_numpy(entries, np.float32)
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of up to ``size`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of about ``n_bytes`` at most, going by the mean size of a row."""
    for batch in batches:
        yield from split_batches_by_rows(
            [batch], 1 + len(batch) * n_bytes // (1 + batch.nbytes)
        )


def group_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int, extra_per_row: int = 0
) -> Iterator[list[pa.RecordBatch]]:
    """The non-empty batches in lists that each end once they reach ``n_bytes``."""
    load, size = [], 0
    for batch in filter(len, batches):
        load.append(batch)
        size += batch.nbytes + extra_per_row * batch.num_rows
        if size >= n_bytes:
            yield load
            load, size = [], 0
    if load:
        yield load
