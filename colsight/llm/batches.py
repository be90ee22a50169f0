"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsight.tasks import Batches, map_batches, ship_library

# Process text in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024
# Fixed overhead added to each row's size, which bounds the number of empty rows in a slice.
_ROW_OVERHEAD_BYTES = 64
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, grouped and sorted by the bigint column `key`.

    Unlike `applyInArrow`, one call handles many small groups. The caller must bound the group size.
    """

    def map_complete_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(combined[key].to_numpy())[-2]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield from func(combined.slice(0, last_group_start))
        for combined in pending:
            yield from func(combined)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), map_complete_groups, schema
    )


def iter_groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Iterate over the groups in a single `map_groups` batch."""
    return (
        batch[start:end]
        for start, end in pairwise(run_bounds(batch[key].to_numpy()).tolist())
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of UTF-8 encoded texts as an Arrow UDF returning `return_type`."""
    ship_library(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices_by_size(texts)]
        )

    return F.arrow_udf(map_slices, return_type)(encode_utf8(text))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes for transfer to Python, treating null as empty.

    Spark sends batches of up to 64 MB, and the executor and its Python worker each hold several
    copies. To limit memory use, this sets a smaller batch size unless the session already sets one.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return F.coalesce(text, F.lit("")).cast("binary")


def slices_by_size(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices that exceed `target_bytes` by at most their last value."""
    starts = lengths_to_offsets(_estimate_row_bytes(values))[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(starts // target_bytes).tolist())
    ]


def rebatch_by_size(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Rebatch rows to about `target_bytes` of a binary column, regardless of input batching."""
    pending, bytes_seen = [], 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(_estimate_row_bytes(batch[column]))
        for start, end in pairwise(run_bounds(offsets[:-1] // target_bytes).tolist()):
            pending.append(batch[start:end])
            if offsets[end] // target_bytes > offsets[start] // target_bytes:
                yield pa.concat_batches(pending)
                pending = []
        bytes_seen = offsets[-1]
    if pending:
        yield pa.concat_batches(pending)


def sum_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-task count arrays, which `update_counts` updates in place for each batch.

    Partial counts are aggregated in a shuffle, so only the total is collected to the driver.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            update_counts(counts, batch)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})

    partial_counts = map_batches(df, count_partition, "cell bigint, n bigint")
    summed = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.ravel()[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def from_binary(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of an Arrow binary array, and the offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    byte_offsets = np.frombuffer(
        offsets_buffer, offset_type, values.offset + len(values) + 1
    )[values.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return data, (byte_offsets - byte_offsets[0]).astype(np.int64) // data.itemsize


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets; the inverse of `from_binary`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES
