"""Helpers for sizing, converting and rebatching Arrow data for NumPy processing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 2 MB unless it is already configured.

    Text data fills Spark's default 64 MB batches. Executors hold several off-heap copies of each
    batch, in JVM buffers and in the Python worker, and neither releases that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


def set_default_parquet_batch_size(spark: SparkSession) -> None:
    """Set the session's Parquet reader batch size to 128 rows unless it is already configured.

    Spark defaults to 4096 rows regardless of text length. Each task buffers a batch in one array
    that doubles until the data fits, and these large allocations grow the heap.
    """
    if spark.conf.get(_PARQUET_BATCH_SIZE_KEY, None) is None:
        spark.conf.set(_PARQUET_BATCH_SIZE_KEY, "128")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 boundary offsets of a string array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive items, splitting where offsets cross a multiple of ``size``."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = find_run_starts(batch[key].to_numpy())[-1]
        pending = [batch[last_run_start:]]
        if last_run_start:
            yield batch[:last_run_start]
    yield from pending
