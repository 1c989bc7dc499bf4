"""Utilities for running NumPy code on Arrow batches in the executors' Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.shipping import ship_library

# Process text in slices of this many bytes so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers() -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured.

    By default, a text batch takes tens of megabytes, and several copies are held off-heap.
    """
    ship_library()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy otherwise retain it until process exit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges weighing at most ``limit``, excluding their last item."""
    preceding_weights = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(preceding_weights // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def split_by_text_bytes(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a batch of texts into row ranges of about ``limit`` bytes each."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 64, limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs. ``offsets`` must cover all of ``values``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(values, offsets[non_empty_runs])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and item offsets without copying the values."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that takes a text column and any additional columns.

    Each call to ``func`` receives whole rows totalling about ``slice_bytes`` of text.
    """
    prepare_workers()

    def apply(*columns: pa.Array) -> pa.Array:
        ranges = split_by_text_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(c[start:end] for c in columns)) for start, end in ranges]
        )

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, then release memory because workers are reused."""
    prepare_workers()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    prepare_workers()
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames. Either side may be empty."""
    prepare_workers()
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)
