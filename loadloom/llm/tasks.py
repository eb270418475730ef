"""Helpers for running NumPy and Arrow code inside Spark tasks, in batches of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64


def sanitise_text(column: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


class _PickleByValue:
    """Serialises a value and the code it needs with cloudpickle. Unpickling returns the unwrapped value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once, so its caches are reused across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function on Arrow string or binary arrays as a UDF, passing it about ``batch_bytes`` per call."""
    broadcast_func = broadcast_model(spark, func)

    @F.arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                broadcast_func.value(batch[batch_slice])
                for batch_slice in slice_by_bytes(batch, batch_bytes)
            )
            # Workers are reused, and Arrow's pool would otherwise hold its peak memory on top of NumPy's allocations.
            pa.default_memory_pool().release_unused()

    return apply_in_batches


def slice_by_bytes(
    values: pa.Array | pa.ChunkedArray, limit: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes. Values are never split, so a slice's last may overshoot."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: the start of each range, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a string or binary array's data, and each value's offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``data`` into one binary value per offset range. The inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
