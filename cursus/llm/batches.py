"""Arrow batch utilities for tasks: size-bounded slicing, flat buffers and per-worker state."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise, starmap
from operator import itemgetter
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from fixed-size broadcast data."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *factory_args: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": factory_args})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


def map_texts(
    function: Callable[[pa.Array], pa.Array], texts: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to a string column, one :func:`iter_text_slices` slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_slices(batch))
        # Workers are reused across tasks, so the pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(F.make_valid_utf8(texts))


def summarise_texts(
    function: Callable[[pa.Array], pa.Array], texts: Column | str, result_type: str
) -> Column:
    """Apply ``function`` like :func:`map_texts`, when a full batch of results fits in memory.

    Spark evaluates any number of these columns in one Python worker instead of one per column.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(function, iter_text_slices(batch))))

    return F.arrow_udf(process_batch, result_type)(F.make_valid_utf8(texts))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over slices of about ``SLICE_BYTES`` to bound a task's working memory.

    Individual texts are never split. Nulls are replaced with empty strings.
    """
    texts = texts.fill_null("")
    return (
        texts[row_slice]
        for row_slice in iter_row_slices(pc.binary_length(texts).to_numpy())
    )


def iter_row_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Iterate over slices of consecutive rows whose sizes total about ``SLICE_BYTES``."""
    end_offsets = np.cumsum(row_sizes, dtype=np.int64)
    return starmap(slice, pairwise(find_run_boundaries(end_offsets // SLICE_BYTES)))


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices per ``key`` value. The input must be sorted by ``key``."""
    keyed_slices = (
        (batch[key][start].as_py(), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(
            find_run_boundaries(batch[key].to_numpy(zero_copy_only=False))
        )
    )
    for _, group in groupby(keyed_slices, itemgetter(0)):
        yield map(itemgetter(1), group)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``elements``, split at element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * elements.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(elements)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``elements`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(elements))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
