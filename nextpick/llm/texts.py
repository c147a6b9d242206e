"""Helpers for passing text to Python workers as Arrow buffers. Null text is treated as empty throughout."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nextpick.operators.batches import to_numpy, combine_chunks

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def map_text(
    text: Column, fn_factory: Callable[[], Callable[[str], Any]], result_type: str
) -> Column:
    """Apply a function to every text. ``fn_factory`` is called once per task to create that function.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = fn_factory()
        for texts in batches:
            yield pa.array(
                [fn(raw.as_py().decode(errors="replace")) for raw in texts], arrow_type
            )

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF again for a filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(encode_utf8(text))


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into blocks whose ``text`` size exceeds ``block_bytes`` by at most one row."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            row_sizes = to_numpy(pc.binary_length(batch["text"]), np.int64) + ROW_BYTES
            block_ids = (bytes_seen + np.cumsum(row_sizes) - row_sizes) // block_bytes
            bytes_seen += row_sizes.sum()
            for start, end in pairwise(find_run_bounds(block_ids)):
                yield block_ids[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_block_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches(
            [batch_slice for _, batch_slice in slices]
        ).combine_chunks()


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values, followed by ``len(values)``."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row bounds: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    column = combine_chunks(column).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack values into a binary column (inverse of ``unpack_binary``). Spark copies binary in bulk, but arrays per element."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
